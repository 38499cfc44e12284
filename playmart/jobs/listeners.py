"""Jobs on listeners over time: subscription history, retention, outcomes of
a load, and recommendations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_utc, to_int32, wall_time
from playmart.jobs.loads import LOAD_SONGPLAYS_PLAYS_SQL, seeded_warehouse
from playmart.jobs.sql_parts import USER_ID
from playmart.operators.filters import filter_next_song
from playmart.plans import churn, listeners, recommend
from playmart.plans.loads import load_events
from playmart.plans.staging import event_batch, loadable_events
from playmart.plans.star import fresh_first_events
from playmart.plans.warehouse import fresh_warehouse
from playmart.sources.scratch import materialize
from playmart.sources.tables import log_records, read_table

LAST_WEEK = datetime.datetime(2024, 2, 5)


def load_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's subscription periods: built from the stored facts, then
    kept up to date by a load of the log."""
    wh = seeded_warehouse(spark, tables_dir)
    listeners.update_level_history(wh)
    events = materialize(event_batch(log_records(spark, tables_dir), "plays"), "event-batch")
    load_events(wh, loadable_events(events), "plays")
    return wh.read("level_history")


LOAD_LEVEL_HISTORY_SQL = f"""
WITH marked AS (
  SELECT user_id, start_time, level,
         CAST(lag(level) OVER (PARTITION BY user_id ORDER BY start_time) IS DISTINCT FROM level AS INT) AS starts
  FROM ({LOAD_SONGPLAYS_PLAYS_SQL}) WHERE level IS NOT NULL
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY start_time) AS run FROM marked
)
SELECT user_id, level, MIN(start_time) AS valid_from,
       lead(MIN(start_time)) OVER (PARTITION BY user_id ORDER BY run) AS valid_to, COUNT(*) AS facts
FROM numbered GROUP BY user_id, level, run
"""


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who come back, per week of first play and weeks since, over
    the stored plays and those that a load of the log adds."""
    stored = read_table(spark, tables_dir, "stored_songplays").select("start_time", "user_id", "song")
    events = loadable_events(event_batch(log_records(spark, tables_dir), "plays"))
    new = fresh_first_events(stored, events).select(*stored.columns)
    return listeners.weekly_retention(stored.unionByName(new))


WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week
  FROM ({LOAD_SONGPLAYS_PLAYS_SQL}) WHERE song IS NOT NULL
), firsts AS (SELECT user_id, MIN(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INT) AS weeks_later, COUNT(*) AS users, cohort_users
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""


def reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, what a load by the row loader's rules makes of its lines."""
    return listeners.reconcile_load(log_records(spark, tables_dir), read_table(spark, tables_dir, "stored_songplays"))


RECONCILE_LOAD_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_path, line_no, page IS NOT DISTINCT FROM 'NextSong' AS played,
         epoch_ms(ts) AS start_time, {USER_ID} AS user_id FROM log_records
), keyed AS (
  SELECT *, played AND start_time IS NOT NULL AND user_id IS NOT NULL AS usable FROM lines
), placed AS (
  SELECT k.*, s.user_id IS NOT NULL AS is_stored,
         row_number() OVER (PARTITION BY usable, k.start_time, k.user_id ORDER BY k.file_path, k.line_no) AS place
  FROM keyed k LEFT JOIN stored_songplays s ON k.start_time = s.start_time AND k.user_id = s.user_id
)
SELECT file_path, COUNT(*) AS lines, count_if(NOT played) AS other_pages, count_if(played AND NOT usable) AS set_aside,
       count_if(usable AND is_stored) AS already_stored, count_if(usable AND NOT is_stored AND place > 1) AS repeated,
       count_if(usable AND NOT is_stored AND place = 1) AS loaded
FROM placed GROUP BY file_path
"""


def recommend_songs(spark: SparkSession, tables_dir: str, until: datetime.datetime = LAST_WEEK) -> DataFrame:
    """Ten songs for every listener that they haven't played before ``until``
    (UTC), learned from the plays before then."""
    plays = filter_next_song(log_records(spark, tables_dir)).select(
        "file_path", "line_no", to_int32("userId").alias("user_id"), epoch_ms_to_utc("ts").alias("start_time"), "song", "artist"
    )
    past = plays.where(F.col("start_time") < wall_time(until))
    return recommend.recommend_songs(past.dropna().distinct())


def predict_churn(spark: SparkSession, tables_dir: str, until: datetime.datetime = LAST_WEEK) -> DataFrame:
    """How likely each listener is to play nothing in the week from ``until``
    (UTC) on, learned from the plays before then."""
    plays = filter_next_song(log_records(spark, tables_dir)).select(
        "file_path", "line_no", to_int32("userId").alias("user_id"), epoch_ms_to_utc("ts").alias("start_time")
    )
    return churn.predict_churn(plays.dropna().distinct(), until)


def active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active listeners, from stored sketches per day."""
    wh = fresh_warehouse(spark)
    listeners.add_listener_days(wh, log_records(spark, tables_dir))
    return listeners.active_listeners(wh.read("listener_days"))


def song_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which songs listeners break off, and how long each was heard."""
    plays = filter_next_song(log_records(spark, tables_dir)).where(F.col("ts").isNotNull())
    named = plays.select("file_path", "line_no", to_int32("userId").alias("user_id"), "ts", "song", "artist", "length")
    return listeners.song_skips(named.where(F.col("user_id").isNotNull()))


SONG_SKIPS_SQL = f"""
WITH firsts AS (
  SELECT CAST({USER_ID} AS BIGINT) AS user_id, ts, song, artist, length FROM log_records
  WHERE page = 'NextSong' AND ts IS NOT NULL AND {USER_ID} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST({USER_ID} AS BIGINT), ts ORDER BY file_path, line_no) = 1
), followed AS (
  SELECT *, (lead(ts) OVER (PARTITION BY user_id ORDER BY ts) - ts) / 1000 AS pause FROM firsts
)
SELECT song, artist, COUNT(*) AS plays, count_if(coalesce(pause < length, false)) AS skips,
       SUM(least(length, coalesce(pause, length))) AS seconds
FROM followed WHERE song IS NOT NULL AND artist IS NOT NULL AND length > 0 AND length < 'inf'::DOUBLE
GROUP BY song, artist
"""
