"""Jobs that mend what exact catalog matching leaves open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.loads import LOAD_ARTISTS_SQL, LOAD_SONGS_SQL, load_artists, load_songs
from playmart.operators.filters import filter_next_song
from playmart.operators.joins import join_song_catalog
from playmart.plans import curation
from playmart.plans.loads import load_catalog
from playmart.plans.staging import loadable_songs, song_batch
from playmart.plans.warehouse import Warehouse, fresh_warehouse
from playmart.sources.scratch import materialize
from playmart.sources.tables import log_records, song_records, stored_tables


def suggest_catalog_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog song that was probably meant by each played song that
    equals none, after the catalog has been loaded."""
    catalog = join_song_catalog(load_songs(spark, tables_dir), load_artists(spark, tables_dir))
    return curation.suggest_matches(filter_next_song(log_records(spark, tables_dir)), catalog)


def _with_loaded_catalog(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A fresh warehouse with the stored facts and songs, and the batch's songs added."""
    wh = fresh_warehouse(spark)
    stored = stored_tables(spark, tables_dir)
    wh.import_tables({name: stored[name] for name in ("artists", "songs", "songplays")})
    load_catalog(wh, loadable_songs(materialize(song_batch(song_records(spark, tables_dir)), "song-batch")))
    return wh


def merge_duplicate_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songs that the loaded catalog holds twice, merged into one each."""
    return curation.merge_duplicate_songs(_with_loaded_catalog(spark, tables_dir))


MERGE_DUPLICATE_SONGS_SQL = f"""
WITH catalog AS (
  SELECT song_id, min(song_id) OVER (PARTITION BY title, name, duration) AS kept_song_id
  FROM ({LOAD_SONGS_SQL}) s JOIN ({LOAD_ARTISTS_SQL}) a ON s.artist_id = a.artist_id
  WHERE title IS NOT NULL AND name IS NOT NULL AND duration IS NOT NULL AND NOT isnan(duration)
)
SELECT c.song_id, kept_song_id, COUNT(p.song_id) AS plays
FROM catalog c LEFT JOIN stored_songplays p ON c.song_id = p.song_id
WHERE c.song_id <> kept_song_id GROUP BY c.song_id, kept_song_id
"""


def backfill_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after the catalog has been loaded and its open plays
    have been resolved."""
    wh = _with_loaded_catalog(spark, tables_dir)
    curation.backfill_songplays(wh)
    return wh.read("songplays")


BACKFILL_SONGPLAYS_SQL = f"""
WITH recordings AS (
  SELECT title, name, min(struct_pack(s := song_id, a := s.artist_id)) AS b
  FROM ({LOAD_SONGS_SQL}) s JOIN ({LOAD_ARTISTS_SQL}) a ON s.artist_id = a.artist_id
  WHERE title IS NOT NULL AND name IS NOT NULL
  GROUP BY title, name HAVING COUNT(*) = COUNT(duration) AND MIN(duration) = MAX(duration)
)
SELECT start_time, user_id, level, coalesce(song_id, b.s) AS song_id,
       CASE WHEN song_id IS NULL AND b IS NOT NULL THEN b.a ELSE artist_id END AS artist_id,
       session_id, location, user_agent, song, artist
FROM stored_songplays LEFT JOIN recordings ON song_id IS NULL AND song = title AND artist = name
"""
