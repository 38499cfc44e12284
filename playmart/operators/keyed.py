"""Keyed writes: insert-if-absent and column upsert.

Parquet tables enforce no keys and have no ``MERGE``, so both rules are
expressed as DataFrame plans:

* first / last row per key is an aggregate (``min_by`` / ``max_by`` over the
  arrival order), which Spark pre-aggregates on the map side. A key holding a
  third of the batch is reduced to one row per map task before the shuffle,
  so it never lands whole in one task;
* "absent from the target" is a ``left_anti`` join on the key.

Arrival order is given as a list of columns (``file_path``, ``line_no`` for raw
records); rows that tie on it must be copies of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the values of ``columns`` from the key's first row in
    arrival order. NULL values are kept as they are (NULL is not skipped)."""
    key = list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in key and c not in order]
    if not cols:
        return df.select(*key).distinct()
    picked = F.min_by(F.struct(*cols), _order(order)).alias("_first")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """One row per key: the values of ``columns`` from the key's last row in
    arrival order, even where they are NULL."""
    key = list(key)
    picked = F.max_by(F.struct(*columns), _order(order)).alias("_last")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"_last.{c}").alias(c) for c in columns])


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows to append for ``INSERT ... ON CONFLICT (key) DO NOTHING``.

    A stored row always wins; within the batch the first row per key in
    arrival order wins. Batch rows with a NULL in the key are not inserted.
    Appending the result to ``target`` and running again yields nothing, so a
    replayed batch changes nothing.
    """
    key = list(key)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    firsts = first_per_key(batch.where(not_null), key, order, columns)
    return firsts.join(target.select(*key), on=key, how="left_anti")


def rows_with_keys_of(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``target`` whose key a small ``batch`` holds too. The batch is
    broadcast, so the target is scanned where it lies and never shuffled."""
    key = list(key)
    return target.join(F.broadcast(batch.select(*key)), key, "left_semi")


def insert_in_key_order(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """The rows of :func:`insert_if_absent`, each partition holding one range of
    keys. Wide rows move only once: the stored keys travel along with them, and
    a writer that wants neighbouring keys together need not move them again."""
    key = list(key)
    rows = batch.dropna(subset=key).select(*key, *order, *columns).withColumn("_stored", F.lit(False))
    known = target.select(*key).withColumn("_stored", F.lit(True))
    both = rows.unionByName(known, allowMissingColumns=True).repartitionByRange(*key)
    firsts = both.groupBy(*key).agg(
        F.min_by(F.struct(*columns), _order(order)).alias("_first"), F.bool_or("_stored").alias("_stored")
    )
    return firsts.where(~F.col("_stored")).select(*key, *[F.col(f"_first.{c}").alias(c) for c in columns])


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """The target after ``INSERT ... ON CONFLICT (key) DO UPDATE SET c = excluded.c``
    for each batch row in arrival order.

    Columns in ``update`` take the value of the key's last batch row, even a
    NULL; other columns keep the stored value, or for a new key the value of
    its first batch row. Keys absent from the batch are unchanged.

    The result has the target's columns plus ``_change``: ``'added'`` for a new
    key, ``'changed'`` for a stored row whose values differ, NULL otherwise.
    Which side a value comes from is decided by whether the key is present on
    that side, never by ``coalesce``, so a NULL update overwrites.
    """
    key = list(key)
    update = list(update)
    columns = [c for c in target.columns if c not in key]
    keep = [c for c in columns if c not in update]
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    rows = batch.where(not_null)
    aggs = [F.max_by(F.struct(*update), _order(order)).alias("_last")]
    if keep:
        aggs.append(F.min_by(F.struct(*keep), _order(order)).alias("_first"))
    incoming = rows.groupBy(*key).agg(*aggs).withColumn("_in_batch", F.lit(True))
    stored = target.withColumn("_in_target", F.lit(True))
    joined = stored.join(incoming, on=key, how="full_outer")
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for c in columns:
        if c in update:
            out.append(F.when(in_b, F.col(f"_last.{c}")).otherwise(stored[c]).alias(c))
        else:
            out.append(F.when(in_t, stored[c]).otherwise(F.col(f"_first.{c}")).alias(c))
    differs = F.lit(False)
    for c in update:
        differs = differs | ~stored[c].eqNullSafe(F.col(f"_last.{c}"))
    change = (
        F.when(~in_t, F.lit("added"))
        .when(in_b & differs, F.lit("changed"))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.select(*key, *out, change.alias("_change"))
