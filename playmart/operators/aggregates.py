"""Counts, distinct values, sorts and top-k.

Aggregations are hash aggregates with a partial (map-side) step, so skewed
groups are reduced before the shuffle. Top-k plans as a partial and final
``TakeOrderedAndProject``: each task keeps only k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.scratch import materialize


def count_rows(df: DataFrame) -> DataFrame:
    """``COUNT(*)``: one row, ``rows``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_non_null(df: DataFrame, column: str) -> DataFrame:
    """``COUNT(column)``: one row, ``n``."""
    return df.agg(F.count(F.col(column)).alias("n"))


def grouped_count(df: DataFrame, keys: Sequence[str], counted: str, name: str = "n") -> DataFrame:
    """``COUNT(counted) ... GROUP BY keys``. NULL is a group value; a group whose
    counted values are all NULL is kept with count 0."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(name))


def key_order(keys: Sequence[str]) -> list[Column]:
    """Ascending, binary order, NULLs last: the order of ``ORDER BY key``."""
    return [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties at the last place are
    broken by the keys, ascending with NULLs last."""
    return df.orderBy(F.col(measure).desc(), *key_order(keys)).limit(k)


def sort_with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """The rows sorted by ``order`` with their 1-based position.

    A global ``row_number()`` window would pull every row into one task.
    Instead the sort range-partitions the rows; each row's position is its
    partition's offset (a running total over one small row per partition)
    plus its place within the partition. The sorted rows are written once with
    their partition and row number, because two runs of the same sort may cut
    their ranges differently.
    """
    sorted_df = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "sorted-rows",
    )
    sizes = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", "_first_row", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # one row per partition of the sort: bounded by the partition count
    positioned = sorted_df.join(F.broadcast(offsets), on="_part").withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("bigint")
    )
    return positioned.drop("_part", "_row", "_first_row", "_offset").orderBy(name)


def approx_distinct(
    df: DataFrame, keys: Sequence[str], counted: str, name: str, rel_error: float, confidence_z: float = 2.576
) -> DataFrame:
    """Approximate ``COUNT(DISTINCT counted)`` per group with a HyperLogLog++
    sketch whose relative error stays within ``rel_error`` at the confidence
    given by ``confidence_z`` standard deviations (2.576: 99%).

    The sketch's standard error is about ``1.04 / sqrt(2^p)``; ``rsd`` is set
    so that ``confidence_z * rsd <= rel_error``. Sketches merge map-side, so
    memory per group is fixed whatever the group's size.
    """
    rsd = rel_error / confidence_z
    return df.groupBy(*keys).agg(F.approx_count_distinct(F.col(counted), rsd).alias(name))
