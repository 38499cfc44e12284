"""Reading the input tables.

Raw inputs and earlier warehouse contents arrive as parquet tables in one
folder, one ``<name>.parquet`` per table. Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SONG_RECORDS = "song_records"
LOG_RECORDS = "log_records"
STORED = {
    "artists": "stored_artists",
    "songs": "stored_songs",
    "users": "stored_users",
    "songplays": "stored_songplays",
    "time": "stored_time",
}
INPUT_TABLES = (SONG_RECORDS, LOG_RECORDS, *STORED.values())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw song catalog records: ``file_path``, ``line_no`` and the ten record fields."""
    return read_table(spark, folder, SONG_RECORDS)


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listening-log records: ``file_path``, ``line_no`` and the eighteen log fields."""
    return read_table(spark, folder, LOG_RECORDS)


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The warehouse tables of an earlier load, keyed by star-table name."""
    return {star: read_table(spark, folder, name) for star, name in STORED.items()}
