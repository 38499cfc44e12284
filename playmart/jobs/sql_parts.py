"""SQL fragments shared by the DuckDB statements that state what the jobs
return. They restate each rule in SQL, independently of the Spark code."""

from __future__ import annotations

from playmart.plans.staging import EVENT_LENGTHS, SONG_LENGTHS


INT32 = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
NON_EMPTY = (
    "NOT (artist IS NULL AND auth IS NULL AND firstName IS NULL AND gender IS NULL AND itemInSession IS NULL "
    "AND lastName IS NULL AND length IS NULL AND level IS NULL AND location IS NULL AND method IS NULL "
    "AND page IS NULL AND registration IS NULL AND sessionId IS NULL AND song IS NULL AND status IS NULL "
    "AND ts IS NULL AND userAgent IS NULL AND userId IS NULL)"
)


def too_long(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c})) > {n}, false)"


EVENTS_TOO_LONG = " OR ".join(too_long(c, n) for c, n in EVENT_LENGTHS.items())
SONGS_TOO_LONG = " OR ".join(too_long(c, n) for c, n in SONG_LENGTHS.items())

# log candidates with 'NaN' text read as NULL, user id parsed
EVENT_BATCH = f"""
events AS (
  SELECT *, {INT32.format(c="userId")} AS uid FROM (
    SELECT file_path, line_no, ts, NULLIF(userId, 'NaN') AS userId, NULLIF(level, 'NaN') AS level,
           sessionId, NULLIF(location, 'NaN') AS location, NULLIF(userAgent, 'NaN') AS userAgent,
           NULLIF(firstName, 'NaN') AS firstName, NULLIF(lastName, 'NaN') AS lastName,
           NULLIF(gender, 'NaN') AS gender, NULLIF(song, 'NaN') AS song, NULLIF(artist, 'NaN') AS artist,
           CASE WHEN isnan(length) THEN NULL ELSE length END AS length
    FROM log_records WHERE {NON_EMPTY} AND userId IS DISTINCT FROM ''
  )
), staged_e AS (
  SELECT *, CASE
      WHEN userId IS NOT NULL AND uid IS NULL THEN 'user_id_not_int'
      WHEN {EVENTS_TOO_LONG} THEN 'too_long'
      WHEN userId IS NULL THEN 'user_id_null'
      WHEN uid = 0 THEN 'user_id_zero'
      WHEN ts IS NULL THEN 'start_time_null' END AS reason,
    NOT (userId IS NOT NULL AND uid IS NULL) AND NOT ({EVENTS_TOO_LONG}) AS fits
  FROM events
)"""

# song candidates with 'NaN' text and NaN numbers read as NULL
SONG_BATCH = f"""
songs AS (
  SELECT file_path, line_no, num_songs, NULLIF(artist_id, 'NaN') AS artist_id,
         CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS artist_latitude,
         CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS artist_longitude,
         NULLIF(artist_location, 'NaN') AS artist_location, NULLIF(artist_name, 'NaN') AS artist_name,
         NULLIF(song_id, 'NaN') AS song_id, NULLIF(title, 'NaN') AS title,
         CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration, year
  FROM song_records WHERE song_id IS DISTINCT FROM ''
), staged_s AS (
  SELECT *, CASE
      WHEN song_id IS NULL THEN 'song_id_null'
      WHEN artist_id IS NULL THEN 'artist_id_null'
      WHEN {SONGS_TOO_LONG} THEN 'too_long' END AS reason,
    NOT ({SONGS_TOO_LONG}) AS fits
  FROM songs
)"""

STAGED_EVENT_COLUMNS = """epoch_ms(ts) AS start_time, CAST(uid AS BIGINT) AS user_id, level, sessionId AS session_id,
       location, userAgent AS user_agent, firstName AS first_name, lastName AS last_name, gender, song,
       artist, length"""
STAGED_SONG_COLUMNS = """song_id, title, artist_id, year, duration, artist_name AS name,
       artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude"""


USER_ID = INT32.format(c="userId")
