"""File export and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.staging import event_batch, staged_events
from playmart.sources.scratch import new_location
from playmart.sources.delimited import write_delimited as write_text
from playmart.sources.tables import log_records


def staged_event_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged events of the log batch, in staging column order."""
    return staged_events(event_batch(log_records(spark, tables_dir), "bulk"))


def write_delimited(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the staged events as pipe-delimited text into ``folder`` (a new
    folder under the shared checkpoint folder by default) and return the
    written lines."""
    folder = folder or new_location(spark, "delimited")
    write_text(staged_event_columns(spark, tables_dir), folder)
    return spark.read.text(folder, lineSep="\n").withColumnRenamed("value", "line")
