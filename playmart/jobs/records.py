"""Jobs over raw records: projections, filters, conversions and small counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import (
    epoch_ms_to_local,
    epoch_ms_to_utc,
    iso_week,
    normalize_nulls,
    to_int32,
    weekday_monday0,
    weekday_sunday0,
)
from playmart.operators import aggregates, filters, projections
from playmart.plans.reports import level_upgrades_by_day as changes_by_day
from playmart.schema import ARRIVAL_ORDER, ORIGIN_FIELDS
from playmart.sources.tables import INPUT_TABLES, log_records, read_table, song_records
from playmart.jobs.sql_parts import NON_EMPTY, USER_ID

# ------------------------------------------------------------ projections


def project_staging_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine of the ten song fields under staging names, every record."""
    return projections.project_staging_songs(song_records(spark, tables_dir))


PROJECT_STAGING_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""


def project_staging_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve of the eighteen log fields under staging names, values unconverted."""
    return projections.project_staging_events(log_records(spark, tables_dir))


PROJECT_STAGING_EVENTS_SQL = """
SELECT ts AS start_time, userId AS user_id, level, sessionId AS session_id, location,
       userAgent AS user_agent, firstName AS first_name, lastName AS last_name, gender, song, artist, length
FROM log_records
"""


def project_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five artist columns of every song record."""
    return projections.project_artists(song_records(spark, tables_dir))


PROJECT_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_records
"""


def project_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five song columns of every song record."""
    return projections.project_songs(song_records(spark, tables_dir))


PROJECT_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records"


def project_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five user columns of every log record."""
    return projections.project_users(log_records(spark, tables_dir))


PROJECT_USERS_SQL = (
    "SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM log_records"
)

# ------------------------------------------------------------ filters


def filter_next_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play events, by exact page name."""
    return filters.filter_next_song(log_records(spark, tables_dir)).select(
        "file_path", "line_no", "ts", "userId", "song"
    )


FILTER_NEXT_SONG_SQL = "SELECT file_path, line_no, ts, userId, song FROM log_records WHERE page = 'NextSong'"


def filter_identified_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a user id other than ``''`` (NULL passes)."""
    return filters.filter_identified_events(log_records(spark, tables_dir)).select(
        "file_path", "line_no", "userId", "auth"
    )


FILTER_IDENTIFIED_EVENTS_SQL = (
    "SELECT file_path, line_no, userId, auth FROM log_records WHERE userId IS DISTINCT FROM ''"
)


def filter_identified_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song records with a song id other than ``''`` (NULL passes)."""
    return filters.filter_identified_songs(song_records(spark, tables_dir)).select(
        "file_path", "line_no", "song_id", "title"
    )


FILTER_IDENTIFIED_SONGS_SQL = (
    "SELECT file_path, line_no, song_id, title FROM song_records WHERE song_id IS DISTINCT FROM ''"
)


def filter_valid_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified events whose user id parses to an integer other than 0."""
    logs = filters.filter_identified_events(log_records(spark, tables_dir))
    rows = logs.select("file_path", "line_no", to_int32("userId").alias("user_id"))
    return filters.filter_valid_users(rows)


FILTER_VALID_USERS_SQL = f"""
SELECT file_path, line_no, CAST(uid AS BIGINT) AS user_id FROM (
  SELECT file_path, line_no, {USER_ID} AS uid FROM log_records WHERE userId IS DISTINCT FROM ''
) WHERE uid IS NOT NULL AND uid <> 0
"""


def drop_null_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with an event time, as UTC wall time."""
    plays = filters.filter_next_song(log_records(spark, tables_dir))
    rows = plays.select("file_path", "line_no", epoch_ms_to_utc("ts").alias("start_time"))
    return filters.drop_null_timestamps(rows)


DROP_NULL_TIMESTAMPS_SQL = """
SELECT file_path, line_no, epoch_ms(ts) AS start_time FROM log_records
WHERE page = 'NextSong' AND ts IS NOT NULL
"""


def stop_at_empty_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before the first empty record of their file (opt-in truncation)."""
    rows = filters.stop_at_empty_record(log_records(spark, tables_dir))
    return rows.select("file_path", "line_no", "ts", "userId", "page").distinct()


STOP_AT_EMPTY_RECORD_SQL = f"""
WITH stops AS (
  SELECT file_path, min(line_no) AS e FROM log_records WHERE NOT ({NON_EMPTY}) GROUP BY file_path
)
SELECT DISTINCT l.file_path, l.line_no, l.ts, l.userId, l.page
FROM log_records l LEFT JOIN stops s ON l.file_path = s.file_path
WHERE s.e IS NULL OR l.line_no < s.e
"""


def first_record_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record of each song file."""
    return filters.first_record_per_file(song_records(spark, tables_dir)).drop("line_no")


FIRST_RECORD_PER_FILE_SQL = """
SELECT DISTINCT s.file_path, num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM song_records s
JOIN (SELECT file_path, min(line_no) AS line_no FROM song_records GROUP BY file_path) f
  ON s.file_path = f.file_path AND s.line_no = f.line_no
"""

# ------------------------------------------------------------ conversions


def normalize_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song record with ``'NaN'`` text and NaN numbers read as NULL."""
    return normalize_nulls(song_records(spark, tables_dir), exclude=ORIGIN_FIELDS)


NORMALIZE_NULLS_SQL = """
SELECT file_path, line_no, num_songs, NULLIF(artist_id, 'NaN') AS artist_id,
       CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS artist_latitude,
       CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS artist_longitude,
       NULLIF(artist_location, 'NaN') AS artist_location, NULLIF(artist_name, 'NaN') AS artist_name,
       NULLIF(song_id, 'NaN') AS song_id, NULLIF(title, 'NaN') AS title,
       CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration, year
FROM song_records
"""


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user id text with its 32-bit integer value, or NULL."""
    texts = log_records(spark, tables_dir).where(F.col("userId").isNotNull()).select("userId").distinct()
    uid = to_int32("userId")
    return texts.select("userId", uid.alias("user_id"), uid.isNotNull().alias("ok"))


CAST_TO_SCHEMA_SQL = f"""
SELECT userId, CAST(uid AS BIGINT) AS user_id, uid IS NOT NULL AS ok
FROM (SELECT DISTINCT userId, {USER_ID} AS uid FROM log_records WHERE userId IS NOT NULL)
"""


def _distinct_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_records(spark, tables_dir).where(F.col("ts").isNotNull()).select("ts").distinct()


def epoch_ms_to_utc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event time as UTC wall time."""
    return _distinct_ts(spark, tables_dir).select("ts", epoch_ms_to_utc("ts").alias("start_time"))


EPOCH_MS_TO_UTC_SQL = "SELECT DISTINCT ts, epoch_ms(ts) AS start_time FROM log_records WHERE ts IS NOT NULL"

LOCAL_ZONE = "America/New_York"  # zone of the wall-clock report


def epoch_ms_to_local_job(spark: SparkSession, tables_dir: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Each distinct event time as wall-clock time in ``tz``."""
    return _distinct_ts(spark, tables_dir).select("ts", epoch_ms_to_local("ts", tz).alias("local_time"))


EPOCH_MS_TO_LOCAL_SQL = """
SELECT DISTINCT ts, timezone('America/New_York', epoch_ms(ts)::TIMESTAMPTZ)::TIMESTAMP AS local_time
FROM log_records WHERE ts IS NOT NULL
"""


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day, month and year of each distinct event time."""
    times = _distinct_ts(spark, tables_dir).select(epoch_ms_to_utc("ts").alias("start_time"))
    t = F.col("start_time")
    return times.select(
        "start_time",
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
    )


CALENDAR_PARTS_SQL = """
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(month(start_time) AS INT) AS month, CAST(year(start_time) AS INT) AS year
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_records WHERE ts IS NOT NULL)
"""


def _distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        log_records(spark, tables_dir)
        .where(F.col("ts").isNotNull())
        .select(F.to_date(epoch_ms_to_utc("ts")).alias("day"))
        .distinct()
    )


def iso_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week and calendar year of each distinct event date."""
    return _distinct_days(spark, tables_dir).select("day", iso_week("day").alias("week"), F.year("day").alias("year"))


ISO_WEEK_SQL = """
SELECT day, CAST(week(day) AS INT) AS week, CAST(year(day) AS INT) AS year
FROM (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day FROM log_records WHERE ts IS NOT NULL)
"""


def weekday_sunday0_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, Sunday = 0, of each distinct event date."""
    return _distinct_days(spark, tables_dir).select("day", weekday_sunday0("day").alias("weekday"))


WEEKDAY_SUNDAY0_SQL = """
SELECT day, CAST(dayofweek(day) AS INT) AS weekday
FROM (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day FROM log_records WHERE ts IS NOT NULL)
"""


def weekday_monday0_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday, Monday = 0, of each distinct event date."""
    return _distinct_days(spark, tables_dir).select("day", weekday_monday0("day").alias("weekday"))


WEEKDAY_MONDAY0_SQL = """
SELECT day, CAST(isodow(day) - 1 AS INT) AS weekday
FROM (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day FROM log_records WHERE ts IS NOT NULL)
"""


def distinct_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event times of the plays, for the calendar dimension."""
    plays = filters.filter_next_song(log_records(spark, tables_dir)).where(F.col("ts").isNotNull())
    return plays.select("ts").distinct().select(epoch_ms_to_utc("ts").alias("start_time"))


DISTINCT_TIMESTAMPS_SQL = """
SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_records WHERE page = 'NextSong' AND ts IS NOT NULL
"""

# ------------------------------------------------------------ per-user and per-file counts


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose level at their first play differs from their last play's.
    First and last come from one aggregate over the arrival order."""
    plays = filters.filter_next_song(log_records(spark, tables_dir)).select(
        *ARRIVAL_ORDER, to_int32("userId").alias("user_id"), "level"
    ).where(F.col("user_id").isNotNull())
    order = F.struct(*ARRIVAL_ORDER)
    ends = plays.groupBy("user_id").agg(
        F.min_by("level", order).alias("first_level"), F.max_by("level", order).alias("last_level")
    )
    return ends.where(~F.col("first_level").eqNullSafe(F.col("last_level")))


LEVEL_CHANGES_SQL = f"""
WITH p AS (
  SELECT CAST({USER_ID} AS BIGINT) AS user_id, level, file_path, line_no
  FROM log_records WHERE page = 'NextSong'
), r AS (
  SELECT user_id, level,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path, line_no) AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line_no DESC) AS b
  FROM p WHERE user_id IS NOT NULL
)
SELECT f.user_id, f.level AS first_level, l.level AS last_level
FROM r f JOIN r l ON f.user_id = l.user_id AND f.a = 1 AND l.b = 1
WHERE f.level IS DISTINCT FROM l.level
"""


def grouped_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL levels per (page, level); groups of NULL level keep count 0."""
    return aggregates.grouped_count(log_records(spark, tables_dir), ["page", "level"], "level", "n")


GROUPED_COUNT_SQL = "SELECT page, level, COUNT(level) AS n FROM log_records GROUP BY page, level"


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` user id texts with the most plays in the raw log."""
    plays = filters.filter_next_song(log_records(spark, tables_dir)).where(
        F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))
    )
    counts = plays.groupBy("userId").agg(F.count(F.lit(1)).alias("plays"))
    return aggregates.top_k(counts, "plays", ["userId"], k)


TOP_K_SQL = """
SELECT userId, COUNT(*) AS plays FROM log_records
WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY userId ORDER BY plays DESC, userId LIMIT 10
"""


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table."""
    parts = [
        aggregates.count_rows(read_table(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in INPUT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in INPUT_TABLES
)


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL event times in the raw log and in the stored calendar."""
    logs = aggregates.count_non_null(log_records(spark, tables_dir), "ts").select(
        F.lit("log_records").alias("table_name"), "n"
    )
    cal = aggregates.count_non_null(read_table(spark, tables_dir, "stored_time"), "start_time").select(
        F.lit("stored_time").alias("table_name"), "n"
    )
    return logs.unionByName(cal)


COUNT_NON_NULL_SQL = """
SELECT 'log_records' AS table_name, COUNT(ts) AS n FROM log_records
UNION ALL SELECT 'stored_time', COUNT(start_time) FROM stored_time
"""


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: its distinct lines and how many of them are plays."""
    lines = log_records(spark, tables_dir).select(
        "file_path", "line_no", F.coalesce(filters.is_play(), F.lit(False)).cast("int").alias("play")
    ).distinct()
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("play").cast("bigint").alias("plays")
    )


LOAD_AUDIT_SQL = """
SELECT file_path, COUNT(*) AS lines, CAST(SUM(play) AS BIGINT) AS plays FROM (
  SELECT DISTINCT file_path, line_no, CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END AS play FROM log_records
) GROUP BY file_path
"""


def level_upgrades_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, users moving from free to paid or back between two
    consecutive plays in the raw log."""
    plays = filters.filter_next_song(log_records(spark, tables_dir)).select(
        "file_path", "line_no", to_int32("userId").alias("user_id"), "level", epoch_ms_to_utc("ts").alias("start_time")
    )
    return changes_by_day(plays)


LEVEL_UPGRADES_BY_DAY_SQL = f"""
WITH p AS (
  SELECT CAST({USER_ID} AS BIGINT) AS user_id, level, epoch_ms(ts) AS start_time, file_path, line_no
  FROM log_records WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL
), q AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY start_time, file_path, line_no) AS prev
  FROM p WHERE user_id IS NOT NULL
)
SELECT CAST(start_time AS DATE) AS day,
       COUNT(DISTINCT CASE WHEN prev = 'free' AND level = 'paid' THEN user_id END) AS upgrades,
       COUNT(DISTINCT CASE WHEN prev = 'paid' AND level = 'free' THEN user_id END) AS downgrades
FROM q WHERE prev IS NOT NULL AND prev <> level
GROUP BY 1
"""
