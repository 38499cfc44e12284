"""Warehouse lifecycle jobs: drop, reset, replace staging, ad-hoc SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.staging import event_batch, staged_events
from playmart.plans.warehouse import Warehouse, fresh_warehouse
from playmart.sources.scratch import new_location
from playmart.schema import DROP_ORDER, STAR_TABLES
from playmart.sources.tables import stored_tables

DEFAULT_SQL = """
SELECT t.weekday, s.level, COUNT(*) AS plays, COUNT(DISTINCT s.user_id) AS users
FROM songplays s JOIN time t ON s.start_time = t.start_time
WHERE s.song IS NOT NULL
GROUP BY t.weekday, s.level
"""
"""Plays and distinct users per weekday and level: a report a user might run."""


def drop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the seven tables of a warehouse holding the five star tables:
    table_name, existed (before), exists (after)."""
    name = f"playmart_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{new_location(spark, name)}'")
    wh = Warehouse(spark, name)
    wh.create_tables(STAR_TABLES)
    wh.import_tables(stored_tables(spark, tables_dir))
    dropped = wh.drop_tables(DROP_ORDER)
    rows = [(t, existed, wh.exists(t)) for t, existed in dropped]
    return spark.createDataFrame(rows, "table_name string, existed boolean, exists boolean")


def reset_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a warehouse holding the stored tables: drop the database with
    everything in it, recreate it and its seven empty tables, and list them."""
    wh = fresh_warehouse(spark)
    wh.import_tables(stored_tables(spark, tables_dir))
    wh.reset(new_location(spark, wh.database))
    return wh.listing()


def replace_staging(wh: Warehouse, batches: list[DataFrame], tz: str = "UTC") -> DataFrame:
    """Stage each batch of log records in turn into ``staging_events``,
    replacing the earlier content, and read the table back."""
    for logs in batches:
        wh.overwrite("staging_events", staged_events(event_batch(logs, "bulk", tz)))
    return wh.read("staging_events")


def query_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run SQL over the stored star tables, visible as ``artists``, ``songs``,
    ``users``, ``songplays`` and ``time``."""
    for star, df in stored_tables(spark, tables_dir).items():
        df.createOrReplaceTempView(star)
    return spark.sql(sql)


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``CREATE TABLE IF NOT EXISTS`` for the seven tables of a warehouse that
    already holds the stored star tables: the star tables keep their rows and
    the staging tables are created empty. Returns the listing."""
    name = f"playmart_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{new_location(spark, name)}'")
    wh = Warehouse(spark, name)
    wh.create_tables(STAR_TABLES)
    wh.import_tables(stored_tables(spark, tables_dir))
    wh.create_tables()
    return wh.listing()
