"""Load jobs.

Whole-batch loads (``bulk_load``, ``plays_load``, ``bulk_load_stored_catalog``)
write into a fresh warehouse database seeded with the stored tables, under
the session's shared checkpoint folder, and return the per-table summary.

Single-step jobs (``load_artists`` ... ``upsert_columns``) return one table as
it stands after its step, composed as ``stored UNION ALL new rows`` (or the
upserted table) without writing; :func:`playmart.plans.loads.load_batch` runs
the same steps against a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_utc, to_int32
from playmart.operators.keyed import insert_if_absent as insert_rows
from playmart.operators.keyed import upsert_columns as upsert_rows
from playmart.operators.projections import project_artists, project_users
from playmart.plans import reports, star
from playmart.plans.loads import batch_dates, compare_songplays, load_batch, verify_songplays
from playmart.plans.staging import event_batch, loadable_events, loadable_songs, song_batch
from playmart.plans.warehouse import Warehouse, fresh_warehouse
from playmart.schema import ARRIVAL_ORDER
from playmart.sources.scratch import materialize
from playmart.sources.tables import log_records, read_table, song_records, stored_tables
from playmart.jobs.sql_parts import EVENT_BATCH, SONG_BATCH, SONGS_TOO_LONG, USER_ID

ORDER = list(ARRIVAL_ORDER)


def seeded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A fresh warehouse holding a copy of the stored star tables."""
    wh = fresh_warehouse(spark)
    wh.import_tables(stored_tables(spark, tables_dir))
    return wh


# ------------------------------------------------------------ whole-batch loads


def bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-based load of the batch; rows breaking the rules are set aside."""
    wh = seeded_warehouse(spark, tables_dir)
    return load_batch(
        wh, song_records(spark, tables_dir), log_records(spark, tables_dir), "bulk", on_violation="quarantine"
    ).summary


def bulk_load_stored_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-based load matching plays against every stored song."""
    wh = seeded_warehouse(spark, tables_dir)
    return load_batch(
        wh, song_records(spark, tables_dir), log_records(spark, tables_dir), "bulk",
        catalog="stored", on_violation="quarantine",
    ).summary


def plays_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-loader load of the batch: first record per song file, plays only,
    users with their latest level."""
    wh = seeded_warehouse(spark, tables_dir)
    return load_batch(wh, song_records(spark, tables_dir), log_records(spark, tables_dir), "plays").summary


def load_then_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-loader load, then fact rows per hour of day over the loaded warehouse."""
    wh = seeded_warehouse(spark, tables_dir)
    load_batch(wh, song_records(spark, tables_dir), log_records(spark, tables_dir), "plays")
    return reports.activity_by_hour(wh.read("songplays"), wh.read("time"))


def compare_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys on which the set-based and the row loader disagree after
    loading the same batch into two copies of the stored warehouse."""
    songs, logs = song_records(spark, tables_dir), log_records(spark, tables_dir)
    bulk_wh = seeded_warehouse(spark, tables_dir)
    plays_wh = seeded_warehouse(spark, tables_dir)
    load_batch(bulk_wh, songs, logs, "bulk", on_violation="quarantine")
    load_batch(plays_wh, songs, logs, "plays")
    # new fact rows only fall in the dates of the batch's events
    dates = batch_dates(logs.select(epoch_ms_to_utc("ts").alias("start_time")))
    return compare_songplays(bulk_wh, plays_wh, dates)


# ------------------------------------------------------------ single steps


def _songs(spark, tables_dir, profile):
    return loadable_songs(song_batch(song_records(spark, tables_dir), profile))


def _events(spark, tables_dir, profile):
    return loadable_events(event_batch(log_records(spark, tables_dir), profile))


def _stored(spark, tables_dir, name):
    return read_table(spark, tables_dir, f"stored_{name}")


def load_artists(spark: SparkSession, tables_dir: str, profile: str = "bulk") -> DataFrame:
    """The artist dimension after adding the batch's new artists."""
    stored = _stored(spark, tables_dir, "artists")
    return stored.unionByName(star.new_artists(stored, _songs(spark, tables_dir, profile)))


def load_songs(spark: SparkSession, tables_dir: str, profile: str = "bulk") -> DataFrame:
    """The song dimension after adding the batch's new songs."""
    stored = _stored(spark, tables_dir, "songs")
    return stored.unionByName(star.new_songs(stored, _songs(spark, tables_dir, profile)))


def load_time(spark: SparkSession, tables_dir: str, profile: str = "bulk") -> DataFrame:
    """The calendar after adding the batch's new event times; weekdays
    count from Sunday (``bulk``) or Monday (``plays``)."""
    stored = _stored(spark, tables_dir, "time")
    return stored.unionByName(star.new_time_rows(stored, _events(spark, tables_dir, profile), "sunday0" if profile == "bulk" else "monday0"))


def load_users_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension after adding new users frozen at their first event."""
    stored = _stored(spark, tables_dir, "users")
    return stored.unionByName(star.new_users_first(stored, _events(spark, tables_dir, "bulk")))


def load_songplays_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after appending the batch's first event per new key, ids
    resolved against the batch's songs. Stops if a new row would repeat a key
    or lack a parent."""
    stored = _stored(spark, tables_dir, "songplays")
    matches = star.batch_matches(_songs(spark, tables_dir, "bulk"))
    new = materialize(star.new_songplays(stored, _events(spark, tables_dir, "bulk"), matches), "new-songplays")
    parents = {"users": load_users_first, "songs": load_songs, "artists": load_artists}
    verify_songplays(new, {name: load(spark, tables_dir) for name, load in parents.items()})
    return stored.unionByName(new)


def load_users_latest_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension after the play-driven upsert of ``level``."""
    stored = _stored(spark, tables_dir, "users")
    return star.users_latest_level(stored, _events(spark, tables_dir, "plays")).drop("_change")


def load_songplays_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after appending the first play per new key, ids resolved
    against the catalog after the batch's songs and artists are added."""
    songs_in = _songs(spark, tables_dir, "plays")
    artists = _stored(spark, tables_dir, "artists")
    songs = _stored(spark, tables_dir, "songs")
    artists_after = artists.unionByName(star.new_artists(artists, songs_in))
    songs_after = songs.unionByName(star.new_songs(songs, songs_in))
    matches = star.stored_matches(songs_after, artists_after)
    stored = _stored(spark, tables_dir, "songplays")
    return stored.unionByName(star.new_songplays(stored, _events(spark, tables_dir, "plays"), matches))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic keyed insert: stored artists plus the first record of each new
    artist_id among all song records, values unchanged."""
    target = _stored(spark, tables_dir, "artists")
    batch = project_artists(song_records(spark, tables_dir), keep=ARRIVAL_ORDER).where(
        F.col("artist_id").isNotNull()
    )
    new = insert_rows(target, batch, ["artist_id"], ORDER, ["name", "location", "latitude", "longitude"])
    return target.unionByName(new)


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic keyed upsert of ``level`` into the stored users from every log
    row with an integer user id."""
    target = _stored(spark, tables_dir, "users")
    rows = project_users(log_records(spark, tables_dir), keep=ARRIVAL_ORDER)
    batch = rows.withColumn("user_id", to_int32("user_id")).where(F.col("user_id").isNotNull())
    return upsert_rows(target, batch, ["user_id"], ORDER, ["level"]).drop("_change")


# ------------------------------------------------------------ the steps in SQL (DuckDB)

_CLEAN_SONGS = f"{SONG_BATCH}, clean_s AS (SELECT * FROM staged_s WHERE reason IS NULL)"
_CLEAN_EVENTS = f"""{EVENT_BATCH}, clean_e AS (
  SELECT *, epoch_ms(ts) AS start_time, CAST(uid AS BIGINT) AS user_id FROM staged_e WHERE reason IS NULL
)"""

LOAD_ARTISTS_SQL = f"""
WITH {_CLEAN_SONGS}, f AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS r
  FROM clean_s
)
SELECT * FROM stored_artists
UNION ALL
SELECT artist_id, name, location, latitude, longitude FROM f
WHERE r = 1 AND artist_id NOT IN (SELECT artist_id FROM stored_artists)
"""

LOAD_SONGS_SQL = f"""
WITH {_CLEAN_SONGS}, f AS (
  SELECT song_id, title, artist_id, year, duration,
         row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS r
  FROM clean_s
)
SELECT * FROM stored_songs
UNION ALL
SELECT song_id, title, artist_id, year, duration FROM f
WHERE r = 1 AND song_id NOT IN (SELECT song_id FROM stored_songs)
"""

LOAD_TIME_SQL = f"""
WITH {_CLEAN_EVENTS}, t AS (SELECT DISTINCT start_time FROM clean_e WHERE start_time IS NOT NULL)
SELECT * FROM stored_time
UNION ALL
SELECT start_time, CAST(hour(start_time) AS INT), CAST(day(start_time) AS INT), CAST(week(start_time) AS INT),
       CAST(month(start_time) AS INT), CAST(year(start_time) AS INT), CAST(dayofweek(start_time) AS INT)
FROM t WHERE start_time NOT IN (SELECT start_time FROM stored_time)
"""

LOAD_USERS_FIRST_SQL = f"""
WITH {_CLEAN_EVENTS}, f AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path, line_no) AS r
  FROM clean_e WHERE user_id IS NOT NULL AND user_id <> 0
)
SELECT * FROM stored_users
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM f
WHERE r = 1 AND user_id NOT IN (SELECT user_id FROM stored_users)
"""

LOAD_SONGPLAYS_BULK_SQL = f"""
WITH {_CLEAN_SONGS}, {_CLEAN_EVENTS},
best AS (
  SELECT title, artist_name AS name, duration, min(struct_pack(s := song_id, a := artist_id)) AS b
  FROM clean_s WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration
), f AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, user_id ORDER BY file_path, line_no) AS r FROM clean_e
)
SELECT * FROM stored_songplays
UNION ALL
SELECT e.start_time, e.user_id, e.level, b.b.s, b.b.a, e.sessionId, e.location, e.userAgent, e.song, e.artist
FROM f e LEFT JOIN best b ON e.song = b.title AND e.artist = b.name AND e.length = b.duration
WHERE e.r = 1 AND NOT EXISTS (
  SELECT 1 FROM stored_songplays s WHERE s.start_time = e.start_time AND s.user_id = e.user_id)
"""

_PLAYS = f"""plays AS (
  SELECT *, epoch_ms(ts) AS start_time, CAST({USER_ID} AS BIGINT) AS user_id,
         CASE WHEN isnan(length) THEN NULL ELSE length END AS len
  FROM log_records WHERE page = 'NextSong' AND ts IS NOT NULL
), good AS (SELECT * FROM plays WHERE user_id IS NOT NULL)"""

_LATEST_LEVEL = """ranked AS (
  SELECT user_id, firstName, lastName, gender, level,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path, line_no) AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line_no DESC) AS z
  FROM batch
), firsts AS (SELECT * FROM ranked WHERE a = 1), lasts AS (SELECT user_id, level FROM ranked WHERE z = 1)
SELECT s.user_id, s.first_name, s.last_name, s.gender,
       CASE WHEN l.user_id IS NOT NULL THEN l.level ELSE s.level END AS level
FROM stored_users s LEFT JOIN lasts l ON s.user_id = l.user_id
UNION ALL
SELECT f.user_id, f.firstName, f.lastName, f.gender, l.level
FROM firsts f JOIN lasts l ON f.user_id = l.user_id
WHERE f.user_id NOT IN (SELECT user_id FROM stored_users)
"""

LOAD_USERS_LATEST_LEVEL_SQL = f"""
WITH {_PLAYS}, batch AS (SELECT * FROM good), {_LATEST_LEVEL}"""

UPSERT_COLUMNS_SQL = f"""
WITH batch AS (
  SELECT CAST({USER_ID} AS BIGINT) AS user_id, firstName, lastName, gender, level, file_path, line_no
  FROM log_records WHERE {USER_ID} IS NOT NULL
), {_LATEST_LEVEL}"""

_PLAYS_CATALOG = f"""first_rec AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS r FROM song_records) WHERE r = 1
), rec AS (
  SELECT file_path, line_no, song_id, title, artist_id, year, artist_name,
         CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration
  FROM first_rec WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND NOT ({SONGS_TOO_LONG})
), new_artists AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS k FROM rec) WHERE k = 1
  AND artist_id NOT IN (SELECT artist_id FROM stored_artists)
), new_songs AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS k FROM rec) WHERE k = 1
  AND song_id NOT IN (SELECT song_id FROM stored_songs)
), artists AS (SELECT artist_id, name FROM stored_artists UNION ALL SELECT * FROM new_artists),
songs AS (SELECT song_id, title, artist_id, duration FROM stored_songs UNION ALL SELECT * FROM new_songs)"""

LOAD_SONGPLAYS_PLAYS_SQL = f"""
WITH {_PLAYS},
{_PLAYS_CATALOG},
best AS (
  SELECT s.title, a.name, s.duration, min(struct_pack(s := s.song_id, a := s.artist_id)) AS b
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  WHERE s.title IS NOT NULL AND a.name IS NOT NULL AND s.duration IS NOT NULL
  GROUP BY s.title, a.name, s.duration
), f AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, user_id ORDER BY file_path, line_no) AS q FROM good
)
SELECT * FROM stored_songplays
UNION ALL
SELECT e.start_time, e.user_id, e.level, b.b.s, b.b.a, e.sessionId, e.location, e.userAgent, e.song, e.artist
FROM f e LEFT JOIN best b ON e.song = b.title AND e.artist = b.name AND e.len = b.duration
WHERE e.q = 1 AND NOT EXISTS (
  SELECT 1 FROM stored_songplays s WHERE s.start_time = e.start_time AND s.user_id = e.user_id)
"""

INSERT_IF_ABSENT_SQL = """
WITH b AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS r
  FROM song_records WHERE artist_id IS NOT NULL
)
SELECT * FROM stored_artists
UNION ALL
SELECT artist_id, name, location, latitude, longitude FROM b
WHERE r = 1 AND artist_id NOT IN (SELECT artist_id FROM stored_artists)
"""

LOAD_THEN_HOURLY_REPORT_SQL = f"""
WITH sp AS ({LOAD_SONGPLAYS_PLAYS_SQL}),
{_PLAYS},
t AS (
  SELECT start_time, hour FROM stored_time
  UNION ALL
  SELECT DISTINCT start_time, CAST(hour(start_time) AS INT) FROM good
  WHERE start_time NOT IN (SELECT start_time FROM stored_time)
)
SELECT COUNT(t.hour) AS users, t.hour FROM sp JOIN t ON sp.start_time = t.start_time
GROUP BY t.hour ORDER BY t.hour NULLS LAST
"""


def _summary_sql(after: dict, changed_users: str) -> str:
    """One row per star table from statements giving each table after a load."""
    parts = []
    for t in ("artists", "songs", "time", "users", "songplays"):
        changed = changed_users if t == "users" else "0"
        matched = "COUNT(song_id)" if t == "songplays" else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{t}' AS table_name, COUNT(*) AS rows, COUNT(*) - (SELECT COUNT(*) FROM stored_{t}) AS added, "
            f"CAST({changed} AS BIGINT) AS changed, {matched} AS matched FROM {after[t]}"
        )
    return "\nUNION ALL\n".join(parts)


BULK_LOAD_SQL = _summary_sql(
    {
        "artists": f"({LOAD_ARTISTS_SQL})",
        "songs": f"({LOAD_SONGS_SQL})",
        "time": f"({LOAD_TIME_SQL})",
        "users": f"({LOAD_USERS_FIRST_SQL})",
        "songplays": f"({LOAD_SONGPLAYS_BULK_SQL})",
    },
    "0",
)

_BULK_SONGPLAYS_STORED_CATALOG = f"""
WITH {_CLEAN_EVENTS},
best AS (
  SELECT s.title, a.name, s.duration, min(struct_pack(s := s.song_id, a := s.artist_id)) AS b
  FROM ({LOAD_SONGS_SQL}) s JOIN ({LOAD_ARTISTS_SQL}) a ON s.artist_id = a.artist_id
  WHERE s.title IS NOT NULL AND a.name IS NOT NULL AND s.duration IS NOT NULL
  GROUP BY s.title, a.name, s.duration
), f AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, user_id ORDER BY file_path, line_no) AS r FROM clean_e
)
SELECT * FROM stored_songplays
UNION ALL
SELECT e.start_time, e.user_id, e.level, b.b.s, b.b.a, e.sessionId, e.location, e.userAgent, e.song, e.artist
FROM f e LEFT JOIN best b ON e.song = b.title AND e.artist = b.name AND e.length = b.duration
WHERE e.r = 1 AND NOT EXISTS (
  SELECT 1 FROM stored_songplays s WHERE s.start_time = e.start_time AND s.user_id = e.user_id)
"""

BULK_LOAD_STORED_CATALOG_SQL = _summary_sql(
    {
        "artists": f"({LOAD_ARTISTS_SQL})",
        "songs": f"({LOAD_SONGS_SQL})",
        "time": f"({LOAD_TIME_SQL})",
        "users": f"({LOAD_USERS_FIRST_SQL})",
        "songplays": f"({_BULK_SONGPLAYS_STORED_CATALOG})",
    },
    "0",
)

_PLAYS_TIME = f"""(
  WITH {_PLAYS}
  SELECT start_time FROM stored_time
  UNION ALL
  SELECT DISTINCT start_time FROM good WHERE start_time NOT IN (SELECT start_time FROM stored_time)
)"""

PLAYS_LOAD_SQL = _summary_sql(
    {
        "artists": f"(WITH {_PLAYS_CATALOG} SELECT * FROM artists)",
        "songs": f"(WITH {_PLAYS_CATALOG} SELECT * FROM songs)",
        "time": _PLAYS_TIME,
        "users": f"({LOAD_USERS_LATEST_LEVEL_SQL})",
        "songplays": f"({LOAD_SONGPLAYS_PLAYS_SQL})",
    },
    f"(SELECT COUNT(*) FROM stored_users s JOIN ({LOAD_USERS_LATEST_LEVEL_SQL}) u "
    "ON s.user_id = u.user_id WHERE s.level IS DISTINCT FROM u.level)",
)

COMPARE_PROFILES_SQL = f"""
WITH b AS ({LOAD_SONGPLAYS_BULK_SQL}), p AS ({LOAD_SONGPLAYS_PLAYS_SQL})
SELECT coalesce(b.start_time, p.start_time) AS start_time, coalesce(b.user_id, p.user_id) AS user_id,
       b.start_time IS NOT NULL AS in_bulk, p.start_time IS NOT NULL AS in_plays,
       b.song_id AS song_id_bulk, p.song_id AS song_id_plays
FROM b FULL OUTER JOIN p ON b.start_time = p.start_time AND b.user_id = p.user_id
WHERE b.start_time IS NULL OR p.start_time IS NULL
   OR b.level IS DISTINCT FROM p.level OR b.song_id IS DISTINCT FROM p.song_id
   OR b.artist_id IS DISTINCT FROM p.artist_id OR b.session_id IS DISTINCT FROM p.session_id
   OR b.location IS DISTINCT FROM p.location OR b.user_agent IS DISTINCT FROM p.user_agent
   OR b.song IS DISTINCT FROM p.song OR b.artist IS DISTINCT FROM p.artist
"""
