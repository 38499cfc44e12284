"""Staging, quarantine, integrity-check and catalog-join jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_utc, is_int32_text, longer_than, nan_text_to_null, to_int32
from playmart.operators import checks, filters, joins
from playmart.operators.keyed import first_per_key
from playmart.plans import staging
from playmart.plans.star import resolve_bounded
from playmart.plans.reports import unmatched_plays as most_unmatched
from playmart.plans.warehouse import Warehouse, fresh_warehouse
from playmart.schema import ARRIVAL_ORDER, ORIGIN_FIELDS
from playmart.sources.tables import log_records, read_table, song_records
from playmart.jobs.sql_parts import (
    EVENT_BATCH,
    INT32,
    NON_EMPTY,
    SONG_BATCH,
    STAGED_EVENT_COLUMNS,
    STAGED_SONG_COLUMNS,
    too_long,
)

ORDER = list(ARRIVAL_ORDER)

# ------------------------------------------------------------ staging


def _song_batch(spark, tables_dir):
    return staging.song_batch(song_records(spark, tables_dir), "bulk")


def _event_batch(spark, tables_dir):
    return staging.event_batch(log_records(spark, tables_dir), "bulk")


def _stage(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    wh.overwrite(table, rows)
    return wh.read(table)


def stage_songs(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Replace the content of ``staging_songs`` with the catalog batch, in
    ``wh`` or a fresh warehouse, and return it."""
    return _stage(wh or fresh_warehouse(spark), "staging_songs", staging.staged_songs(_song_batch(spark, tables_dir)))


STAGE_SONGS_SQL = f"WITH {SONG_BATCH} SELECT {STAGED_SONG_COLUMNS} FROM staged_s WHERE fits"


def stage_events(spark: SparkSession, tables_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Replace the content of ``staging_events`` with the log batch, in ``wh``
    or a fresh warehouse, and return it."""
    return _stage(wh or fresh_warehouse(spark), "staging_events", staging.staged_events(_event_batch(spark, tables_dir)))


STAGE_EVENTS_SQL = f"WITH {EVENT_BATCH} SELECT {STAGED_EVENT_COLUMNS} FROM staged_e WHERE fits"


def quarantine_bulk_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the set-based load sets aside, with the first rule each breaks."""
    return staging.quarantine(_song_batch(spark, tables_dir), _event_batch(spark, tables_dir))


QUARANTINE_BULK_VIOLATIONS_SQL = f"""
WITH {SONG_BATCH}, {EVENT_BATCH}
SELECT DISTINCT 'song_records' AS table_name, file_path, line_no, reason FROM staged_s WHERE reason IS NOT NULL
UNION
SELECT DISTINCT 'log_records', file_path, line_no, reason FROM staged_e WHERE reason IS NOT NULL
"""

# ------------------------------------------------------------ checks


def _log_candidates(spark, tables_dir):
    logs = log_records(spark, tables_dir)
    return filters.filter_identified_events(filters.filter_non_empty(logs))


def _song_candidates(spark, tables_dir):
    return filters.filter_identified_songs(song_records(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys (event time, user) held by more than one incoming event."""
    rows = _log_candidates(spark, tables_dir).select(
        epoch_ms_to_utc("ts").alias("start_time"), to_int32("userId").alias("user_id")
    )
    rows = rows.where(F.col("start_time").isNotNull() & F.col("user_id").isNotNull())
    return checks.check_unique(rows, ["start_time", "user_id"])


CHECK_UNIQUE_SQL = f"""
SELECT start_time, user_id, COUNT(*) AS n FROM (
  SELECT epoch_ms(ts) AS start_time, CAST({INT32.format(c="userId")} AS BIGINT) AS user_id
  FROM log_records WHERE {NON_EMPTY} AND userId IS DISTINCT FROM ''
) WHERE start_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY start_time, user_id HAVING COUNT(*) > 1
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows that would put NULL into a required star-table column."""
    logs = _log_candidates(spark, tables_dir).select(
        *ORIGIN_FIELDS, "ts", nan_text_to_null("userId").alias("userId")
    )
    songs = _song_candidates(spark, tables_dir).select(
        *ORIGIN_FIELDS, nan_text_to_null("song_id").alias("song_id"), nan_text_to_null("artist_id").alias("artist_id")
    )
    log_nulls = checks.check_not_null(logs, ["ts", "userId"], ORIGIN_FIELDS, {"ts": "start_time", "userId": "user_id"})
    song_nulls = checks.check_not_null(songs, ["song_id", "artist_id"], ORIGIN_FIELDS)
    return log_nulls.select(F.lit("log_records").alias("table_name"), *ORIGIN_FIELDS, "column_name").unionByName(
        song_nulls.select(F.lit("song_records").alias("table_name"), *ORIGIN_FIELDS, "column_name")
    )


CHECK_NOT_NULL_SQL = f"""
WITH l AS (SELECT file_path, line_no, ts, NULLIF(userId, 'NaN') AS uid FROM log_records
           WHERE {NON_EMPTY} AND userId IS DISTINCT FROM ''),
     s AS (SELECT file_path, line_no, NULLIF(song_id, 'NaN') AS sid, NULLIF(artist_id, 'NaN') AS aid
           FROM song_records WHERE song_id IS DISTINCT FROM '')
SELECT DISTINCT 'log_records' AS table_name, file_path, line_no, 'start_time' AS column_name FROM l WHERE ts IS NULL
UNION SELECT DISTINCT 'log_records', file_path, line_no, 'user_id' FROM l WHERE uid IS NULL
UNION SELECT DISTINCT 'song_records', file_path, line_no, 'song_id' FROM s WHERE sid IS NULL
UNION SELECT DISTINCT 'song_records', file_path, line_no, 'artist_id' FROM s WHERE aid IS NULL
"""


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References in the stored warehouse that point at no parent row."""
    fact = read_table(spark, tables_dir, "stored_songplays")
    songs = read_table(spark, tables_dir, "stored_songs")
    users = read_table(spark, tables_dir, "stored_users")
    artists = read_table(spark, tables_dir, "stored_artists")
    parts = [
        checks.check_foreign_key(fact, "user_id", users, "user_id", "songplays"),
        checks.check_foreign_key(fact, "song_id", songs, "song_id", "songplays"),
        checks.check_foreign_key(fact, "artist_id", artists, "artist_id", "songplays"),
        checks.check_foreign_key(songs, "artist_id", artists, "artist_id", "songs"),
    ]
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'songplays' AS child_table, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, COUNT(*) AS n
FROM stored_songplays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users) GROUP BY user_id
UNION ALL
SELECT 'songplays', 'song_id', song_id, COUNT(*) FROM stored_songplays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM stored_songs) GROUP BY song_id
UNION ALL
SELECT 'songplays', 'artist_id', artist_id, COUNT(*) FROM stored_songplays
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM stored_artists) GROUP BY artist_id
UNION ALL
SELECT 'songs', 'artist_id', artist_id, COUNT(*) FROM stored_songs
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM stored_artists) GROUP BY artist_id
"""


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming raw values that do not fit the declared column types."""
    logs = _log_candidates(spark, tables_dir)
    log_bad = {"userId": F.col("userId").isNotNull() & ~is_int32_text("userId")}
    log_bad.update({c: longer_than(c, n) for c, n in staging.EVENT_LENGTHS.items()})
    songs = _song_candidates(spark, tables_dir)
    song_bad = {c: longer_than(c, n) for c, n in staging.SONG_LENGTHS.items()}
    return checks.check_values(logs, log_bad, ORIGIN_FIELDS, "log_records").unionByName(
        checks.check_values(songs, song_bad, ORIGIN_FIELDS, "song_records")
    )


def _bad(table: str, column: str, cond: str, where: str) -> str:
    return (
        f"SELECT DISTINCT '{table}' AS table_name, file_path, line_no, '{column}' AS column_name, "
        f"CAST({column} AS VARCHAR) AS value FROM {table} WHERE {where} AND {cond}"
    )


_LOG_WHERE = f"{NON_EMPTY} AND userId IS DISTINCT FROM ''"
_SONG_WHERE = "song_id IS DISTINCT FROM ''"
CHECK_COLUMN_TYPES_SQL = "\nUNION\n".join(
    [_bad("log_records", "userId", f"userId IS NOT NULL AND ({INT32.format(c='userId')}) IS NULL", _LOG_WHERE)]
    + [_bad("log_records", c, too_long(c, n), _LOG_WHERE) for c, n in staging.EVENT_LENGTHS.items()]
    + [_bad("song_records", c, too_long(c, n), _SONG_WHERE) for c, n in staging.SONG_LENGTHS.items()]
)

# ------------------------------------------------------------ joins


def _stored_catalog(spark, tables_dir):
    return joins.join_song_catalog(
        read_table(spark, tables_dir, "stored_songs"), read_table(spark, tables_dir, "stored_artists")
    )


def join_song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored song with its stored artist's name."""
    return _stored_catalog(spark, tables_dir)


JOIN_SONG_CATALOG_SQL = """
SELECT s.song_id, s.title, s.artist_id, s.year, s.duration, a.name
FROM stored_songs s JOIN stored_artists a ON s.artist_id = a.artist_id
"""

_BEST_STORED = """
best AS (
  SELECT title, name, duration, min(struct_pack(s := song_id, a := artist_id)) AS b
  FROM (SELECT s.song_id, s.title, s.artist_id, s.duration, a.name
        FROM stored_songs s JOIN stored_artists a ON s.artist_id = a.artist_id)
  WHERE title IS NOT NULL AND name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, name, duration
)"""


def lookup_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (song_id, artist_id) or NULLs per distinct played (song, artist, length)."""
    plays = filters.filter_next_song(log_records(spark, tables_dir))
    return joins.lookup_song(plays, _stored_catalog(spark, tables_dir))


LOOKUP_SONG_SQL = f"""
WITH {_BEST_STORED},
probes AS (SELECT DISTINCT song, artist, length FROM log_records WHERE page = 'NextSong')
SELECT p.song, p.artist, p.length, b.b.s AS song_id, b.b.a AS artist_id
FROM probes p LEFT JOIN best b ON p.song = b.title AND p.artist = b.name AND p.length = b.duration
"""


def project_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact-shaped rows for every play, ids resolved against the stored catalog."""
    plays = filters.filter_next_song(log_records(spark, tables_dir)).select(
        epoch_ms_to_utc("ts").alias("start_time"),
        to_int32("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        "length",
    )
    # distinct probes are resolved, then broadcast back when their count allows
    resolved = resolve_bounded(plays, joins.best_match(_stored_catalog(spark, tables_dir)))
    return resolved.select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    )


PROJECT_SONGPLAYS_SQL = f"""
WITH {_BEST_STORED}
SELECT epoch_ms(l.ts) AS start_time, CAST({INT32.format(c="l.userId")} AS BIGINT) AS user_id, l.level,
       b.b.s AS song_id, b.b.a AS artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM log_records l LEFT JOIN best b ON l.song = b.title AND l.artist = b.name AND l.length = b.duration
WHERE l.page = 'NextSong'
"""


def join_events_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events left-joined to the batch's staged songs; fans out on
    several matches."""
    wh = fresh_warehouse(spark)
    return joins.join_events_songs(stage_events(spark, tables_dir, wh), stage_songs(spark, tables_dir, wh))


JOIN_EVENTS_STAGING_SQL = f"""
WITH {SONG_BATCH}, {EVENT_BATCH},
e AS (SELECT {STAGED_EVENT_COLUMNS} FROM staged_e WHERE fits),
s AS (SELECT {STAGED_SONG_COLUMNS} FROM staged_s WHERE fits)
SELECT e.start_time, e.user_id, e.song, e.artist, e.length, s.song_id, s.artist_id
FROM e LEFT JOIN s ON e.song = s.title AND e.artist = s.name AND e.length = s.duration
"""


def join_events_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events left-joined to every stored song with its artist name."""
    return joins.join_events_songs(stage_events(spark, tables_dir), _stored_catalog(spark, tables_dir))


JOIN_EVENTS_DIMENSIONS_SQL = f"""
WITH {EVENT_BATCH},
e AS (SELECT {STAGED_EVENT_COLUMNS} FROM staged_e WHERE fits),
c AS (SELECT s.song_id, s.title, s.artist_id, s.duration, a.name
      FROM stored_songs s JOIN stored_artists a ON s.artist_id = a.artist_id)
SELECT e.start_time, e.user_id, e.song, e.artist, e.length, c.song_id, c.artist_id
FROM e LEFT JOIN c ON e.song = c.title AND e.artist = c.name AND e.length = c.duration
"""


def anti_join_new_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times of the batch that the stored calendar does not hold."""
    events = _log_candidates(spark, tables_dir).select(epoch_ms_to_utc("ts").alias("start_time"))
    return joins.new_times(events, read_table(spark, tables_dir, "stored_time"))


ANTI_JOIN_NEW_TIMES_SQL = f"""
SELECT DISTINCT epoch_ms(ts) AS start_time FROM log_records
WHERE {NON_EMPTY} AND userId IS DISTINCT FROM '' AND ts IS NOT NULL
  AND epoch_ms(ts) NOT IN (SELECT start_time FROM stored_time)
"""


def catalog_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: plays, and plays that resolve to a catalog song.

    The catalog is the stored songs plus each song file's first record; a
    song's artist name comes from the stored artists, else from the artist's
    first record in arrival order."""
    records = song_records(spark, tables_dir)
    stored_songs = read_table(spark, tables_dir, "stored_songs").select("title", "artist_id", "duration")
    file_songs = (
        filters.first_record_per_file(records)
        .where(F.col("song_id").isNotNull())
        .select("title", "artist_id", "duration")
    )
    stored_artists = read_table(spark, tables_dir, "stored_artists").select("artist_id", "name")
    record_artists = first_per_key(
        records.where(F.col("artist_id").isNotNull()), ["artist_id"], ORDER, ["artist_name"]
    ).withColumnRenamed("artist_name", "name")
    names = stored_artists.unionByName(
        record_artists.join(stored_artists.select("artist_id"), "artist_id", "left_anti")
    )
    triples = (
        stored_songs.unionByName(file_songs)
        .join(names, "artist_id")
        .where(F.col("title").isNotNull() & F.col("name").isNotNull() & F.col("duration").isNotNull())
        .select("title", "name", "duration")
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    # plays are counted per (day, song) first, so the join sees one row per
    # song and day however popular the song is
    plays = (
        filters.filter_next_song(log_records(spark, tables_dir))
        .where(F.col("ts").isNotNull())
        .groupBy(F.to_date(epoch_ms_to_utc("ts")).alias("day"), "song", "artist", "length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    on = [plays["song"] == triples["title"], plays["artist"] == triples["name"], plays["length"] == triples["duration"]]
    joined = plays.join(triples, on, "left")
    return joined.groupBy("day").agg(
        F.sum("n").alias("plays"), F.sum(F.when(F.col("_hit").isNotNull(), F.col("n")).otherwise(0)).alias("matched")
    )


CATALOG_MATCH_SUMMARY_SQL = """
WITH first_rec AS (
  SELECT s.* FROM song_records s
  JOIN (SELECT file_path, min(line_no) AS line_no FROM song_records GROUP BY file_path) f
    ON s.file_path = f.file_path AND s.line_no = f.line_no
), rec_artists AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS r
    FROM song_records WHERE artist_id IS NOT NULL) WHERE r = 1
), names AS (
  SELECT artist_id, name FROM stored_artists
  UNION ALL SELECT artist_id, name FROM rec_artists WHERE artist_id NOT IN (SELECT artist_id FROM stored_artists)
), songs AS (
  SELECT title, artist_id, duration FROM stored_songs
  UNION ALL SELECT title, artist_id, duration FROM first_rec WHERE song_id IS NOT NULL
), triples AS (
  SELECT DISTINCT s.title, n.name, s.duration FROM songs s JOIN names n ON s.artist_id = n.artist_id
  WHERE s.title IS NOT NULL AND n.name IS NOT NULL AND s.duration IS NOT NULL
)
SELECT CAST(epoch_ms(l.ts) AS DATE) AS day, COUNT(*) AS plays, COUNT(t.title) AS matched
FROM log_records l LEFT JOIN triples t ON l.song = t.title AND l.artist = t.name AND l.length = t.duration
WHERE l.page = 'NextSong' AND l.ts IS NOT NULL
GROUP BY 1
"""


def unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-played (song, artist, length) triples of the raw log that
    resolve to no stored catalog song."""
    plays = filters.filter_next_song(log_records(spark, tables_dir))
    return most_unmatched(plays, _stored_catalog(spark, tables_dir))


UNMATCHED_PLAYS_SQL = """
WITH c AS (
  SELECT DISTINCT s.title, a.name, s.duration FROM stored_songs s JOIN stored_artists a ON s.artist_id = a.artist_id
), p AS (
  SELECT song, artist, length, COUNT(*) AS plays FROM log_records
  WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song, artist, length
)
SELECT p.song, p.artist, p.length, p.plays FROM p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.title = p.song AND c.name = p.artist AND c.duration = p.length)
ORDER BY plays DESC, song NULLS LAST, artist NULLS LAST, length NULLS LAST
LIMIT 20
"""
