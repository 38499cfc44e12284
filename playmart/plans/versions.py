"""Loads that readers see whole or not at all.

A load works on a version of its own: a new database that starts as a copy of
the current one. The name of the current version is the text of one view, so a
single change of that view brings all tables of a finished load to the readers.
A load that fails leaves the view, and all that it leads to, as they were.

Versions share the files of the dates that a load doesn't touch; only the
smaller tables and the batch's own dates are copied. A version must therefore
stay for as long as a later one uses its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_utc
from playmart.plans.loads import LoadResult, load_batch, merge_user_changes
from playmart.plans.warehouse import Warehouse
from playmart.schema import OPTIONAL_TABLES, PARTITION_COLUMN, STAR_TABLES
from playmart.sources.scratch import delete_folder

CURRENT = "current_version"  # view that names the version to read


def current_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """The version of the warehouse ``database`` that the last whole load
    published. It stays as it is while later loads run."""
    first = Warehouse(spark, database)
    if not first.exists(CURRENT):
        return first
    return Warehouse(spark, spark.table(first.qualified(CURRENT)).first()["name"])


def load_whole(
    spark: SparkSession,
    database: str,
    song_records: DataFrame,
    log_records: DataFrame,
    profile: str = "plays",
    on_violation: str = "error",
) -> LoadResult:
    """:func:`~playmart.plans.loads.load_batch` into a new version of the
    warehouse ``database``, published when the load has succeeded.

    After a failure the same load can simply run again. Only one load may run
    at a time: one that finds another version published meanwhile fails."""
    old = current_warehouse(spark, database)
    merge_user_changes(old)  # of a stream that was stopped
    days = log_records.select(F.to_date(epoch_ms_to_utc("ts")).alias("day")).distinct()
    name = f"{database}_{uuid.uuid4().hex[:12]}"
    place = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}_{name[-12:]}"
    new, dated = Warehouse(spark, name), f"{place}_by_date"
    try:
        spark.sql(f"CREATE DATABASE `{name}` LOCATION '{place}'")
        _copy(old, new, dated, [r.day for r in days.collect() if r.day])  # one value per day of the batch
        result = load_batch(new, song_records, log_records, profile, on_violation=on_violation)
        if current_warehouse(spark, database).database != old.database:
            raise RuntimeError(f"another load of {database} was published while this one ran")
    except BaseException:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
        delete_folder(spark, dated)
        raise
    view = Warehouse(spark, database).qualified(CURRENT)
    change = "ALTER" if old.database != database else "CREATE"
    spark.sql(f"{change} VIEW {view} AS SELECT '{name}' AS name")
    return result


def _copy(old: Warehouse, new: Warehouse, dated: str, days: list) -> None:
    """Fill ``new`` with the tables of ``old``. Tables by date lie in the folder
    ``dated`` and refer to the old files, except on ``days``."""
    by_date = [t for t in STAR_TABLES if old.spec(t).date_partitioned]
    for table in by_date:
        # not managed by the catalog, which would delete shared files along with a table
        new.spark.sql(f"{new.create_ddl(new.spec(table))} LOCATION '{dated}/{table}'")
        _share_dates(old, new, table, {str(d) for d in days})
        new.append(table, old.read_dates(table, days))
    new.create_tables()
    optional = [t for t in OPTIONAL_TABLES if old.exists(t)]
    new.create_tables(optional)
    for table in (*STAR_TABLES, *optional):
        if table not in by_date:
            new.append(table, old.read(table))


def _share_dates(old: Warehouse, new: Warehouse, table: str, leave_out: set[str]) -> None:
    """Let ``new`` read the files that ``old`` has for all dates but some."""
    source, parts = old.qualified(table), []
    for row in new.spark.sql(f"SHOW PARTITIONS {source}").collect():
        day = row.partition.removeprefix(f"{PARTITION_COLUMN}=")
        if day not in leave_out:
            part = f"PARTITION (`{PARTITION_COLUMN}` = '{day}')"
            about = new.spark.sql(f"DESCRIBE TABLE EXTENDED {source} {part}").where("col_name = 'Location'")
            parts.append(f"{part} LOCATION '{about.first().data_type}'")  # the partition's comes before the table's
    if parts:
        new.spark.sql(f"ALTER TABLE {new.qualified(table)} ADD {' '.join(parts)}")
