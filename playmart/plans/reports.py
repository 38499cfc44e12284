"""Reports over the star tables.

Each report is a function of DataFrames, so it runs equally over a loaded
warehouse (:class:`playmart.plans.warehouse.Warehouse`) or over exported
tables. Every report names its measure ``users``; only ``users_by_level``
counts users, the others count fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.aggregates import approx_distinct, grouped_count, key_order, sort_with_position, top_k
from playmart.operators.joins import join_plays_time
from playmart.operators.sequences import consecutive_pairs


def top_songs(songplays: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most-played ``(song, artist)`` pairs: artist, song, users."""
    counts = grouped_count(songplays, ["song", "artist"], "song", "users")
    return top_k(counts, "users", ["song", "artist"], k).select("artist", "song", "users")


def _rows_per_calendar_value(songplays: DataFrame, time: DataFrame, part: str) -> DataFrame:
    """Fact rows per value of one calendar column, from the fact joined to the
    calendar on start_time; rows whose value is NULL count 0.

    Fact rows are first counted per start_time (a partial aggregate), so a
    start_time holding many rows joins as one row; the count's shuffle on
    start_time also serves the join."""
    per_time = songplays.groupBy("start_time").agg(F.count(F.lit(1)).alias("_n"))
    joined = join_plays_time(per_time, time.select("start_time", part))
    counted = F.sum(F.when(F.col(part).isNotNull(), F.col("_n")).otherwise(F.lit(0)))
    return (
        joined.groupBy(part)
        .agg(counted.cast("bigint").alias("users"))
        .orderBy(*key_order([part]))
        .select("users", part)
    )


def activity_by_hour(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per hour of day, from the fact joined to the calendar;
    ordered by hour, NULL last: users, hour."""
    return _rows_per_calendar_value(songplays, time, "hour")


def activity_by_day(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per day of month (months pooled), from the fact joined to the
    calendar; ordered by day, NULL last: users, day."""
    return _rows_per_calendar_value(songplays, time, "day")


def top_locations(songplays: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most fact rows, by the whole string:
    users, location."""
    counts = grouped_count(songplays, ["location"], "location", "users")
    return top_k(counts, "users", ["location"], k).select("users", "location")


def distinct_user_levels(songplays: DataFrame) -> DataFrame:
    """Distinct ``(user_id, level)`` pairs of the fact."""
    return songplays.select("user_id", "level").distinct()


def users_by_level(songplays: DataFrame) -> DataFrame:
    """Distinct users per level; a user seen at two levels counts under both.
    Ordered by level, NULL last: users, level."""
    pairs = distinct_user_levels(songplays)
    return grouped_count(pairs, ["level"], "level", "users").orderBy(*key_order(["level"])).select("users", "level")


def sort_users_by_level(users: DataFrame) -> DataFrame:
    """The user dimension sorted by level (binary order, NULL last), then
    user_id, with each row's 1-based position: pos, user_id, level."""
    order = [F.col("level").asc_nulls_last(), F.col("user_id").asc_nulls_last()]
    return sort_with_position(users.select("user_id", "level"), order).select("pos", "user_id", "level")


def approx_users_by_level(songplays: DataFrame, rel_error: float = 0.02) -> DataFrame:
    """Approximate distinct users per non-NULL level, within ``rel_error`` at
    99% confidence, for fact tables too large for exact distinct counts."""
    rows = songplays.where(F.col("level").isNotNull()).select("level", "user_id")
    return approx_distinct(rows, ["level"], "user_id", "users", rel_error)


def unmatched_plays(plays: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-played ``(song, artist, length)`` triples that resolve to
    no catalog song, for catalog curation: song, artist, length, plays.

    Plays are counted per triple first (a partial aggregate, so very popular
    songs cost one row per task), and only the counted triples are checked
    against the catalog."""
    counts = (
        plays.where(F.col("song").isNotNull())
        .groupBy("song", "artist", "length")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    triples = catalog.select("title", "name", "duration").distinct()
    on = [counts["song"] == triples["title"], counts["artist"] == triples["name"], counts["length"] == triples["duration"]]
    missing = counts.join(triples, on, "left_anti")
    return top_k(missing, "plays", ["song", "artist", "length"], k)


def sessions_per_user(songplays: DataFrame) -> DataFrame:
    """Per ``(user_id, session_id)`` of the fact: plays (rows with a song),
    songs (distinct song titles), and the session's first and last start
    time. The distinct count is planned as a partial aggregate on
    ``(user_id, session_id, song)`` first, so a very long session is spread
    over its songs before it is counted."""
    return songplays.groupBy("user_id", "session_id").agg(
        F.count("song").alias("plays"),
        F.countDistinct("song").alias("songs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def level_upgrades_by_day(plays: DataFrame) -> DataFrame:
    """Per UTC day, users whose level changes between two consecutive plays
    (in time order, then arrival order) with the later play on that day:
    upgrades (free to paid) and downgrades (paid to free). Plays without a
    level are left out. ``plays`` has user_id, level, start_time, file_path
    and line_no. Consecutive plays are paired without gathering a user's
    plays into one task (:func:`consecutive_pairs`)."""
    rows = plays.where(
        F.col("user_id").isNotNull() & F.col("level").isNotNull() & F.col("start_time").isNotNull()
    )
    pairs = consecutive_pairs(rows, "user_id", ["start_time", "file_path", "line_no"], "level")
    changes = pairs.where(F.col("_prev") != F.col("level"))
    up = (F.col("_prev") == F.lit("free")) & (F.col("level") == F.lit("paid"))
    down = (F.col("_prev") == F.lit("paid")) & (F.col("level") == F.lit("free"))
    return changes.groupBy(F.to_date("start_time").alias("day")).agg(
        F.countDistinct(F.when(up, F.col("user_id"))).alias("upgrades"),
        F.countDistinct(F.when(down, F.col("user_id"))).alias("downgrades"),
    )
