"""Report jobs over the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_utc
from playmart.operators import filters
from playmart.operators.aggregates import approx_distinct
from playmart.operators.joins import join_plays_time
from playmart.plans import reports
from playmart.sources.tables import log_records, read_table


def _fact(spark, tables_dir):
    return read_table(spark, tables_dir, "stored_songplays")


def _time(spark, tables_dir):
    return read_table(spark, tables_dir, "stored_time")


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most-played (song, artist) pairs of the stored fact."""
    return reports.top_songs(_fact(spark, tables_dir))


def activity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows per hour of day."""
    return reports.activity_by_hour(_fact(spark, tables_dir), _time(spark, tables_dir))


def activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows per day of month, months pooled."""
    return reports.activity_by_day(_fact(spark, tables_dir), _time(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 locations with the most stored fact rows."""
    return reports.top_locations(_fact(spark, tables_dir))


def users_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per level of the stored fact."""
    return reports.users_by_level(_fact(spark, tables_dir))


def distinct_user_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user_id, level) pairs of the stored fact."""
    return reports.distinct_user_levels(_fact(spark, tables_dir))


DISTINCT_USER_LEVELS_SQL = "SELECT DISTINCT user_id, level FROM stored_songplays"


def join_plays_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows with their stored calendar row."""
    fact = _fact(spark, tables_dir).select(
        "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent", "song", "artist",
    )
    cal = _time(spark, tables_dir).select("start_time", "hour", "day", "week", "month", "year", "weekday")
    return join_plays_time(fact, cal)


JOIN_PLAYS_TIME_SQL = """
SELECT g.start_time, g.user_id, g.level, g.song_id, g.artist_id, g.session_id, g.location, g.user_agent,
       g.song, g.artist, h.hour, h.day, h.week, h.month, h.year, h.weekday
FROM stored_songplays g JOIN stored_time h ON g.start_time = h.start_time
"""


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users by level, NULL last, then user_id, with positions."""
    return reports.sort_users_by_level(read_table(spark, tables_dir, "stored_users"))


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY level ASC NULLS LAST, user_id) AS pos, user_id, level
FROM stored_users ORDER BY pos
"""


def approx_users_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per level of the stored fact (2% at 99%)."""
    return reports.approx_users_by_level(_fact(spark, tables_dir), rel_error=0.02)


def approx_listeners_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listeners per UTC day of the raw log (3% at 99%)."""
    plays = filters.filter_next_song(log_records(spark, tables_dir)).where(
        F.col("ts").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))
    )
    days = plays.select(F.to_date(epoch_ms_to_utc("ts")).alias("day"), "userId")
    return approx_distinct(days, ["day"], "userId", "listeners", rel_error=0.03)


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, distinct songs and first and last start per user session of the
    stored fact."""
    return reports.sessions_per_user(_fact(spark, tables_dir))


SESSIONS_PER_USER_SQL = """
SELECT user_id, session_id, COUNT(song) AS plays, COUNT(DISTINCT song) AS songs,
       MIN(start_time) AS first_start, MAX(start_time) AS last_start
FROM stored_songplays GROUP BY user_id, session_id
"""
