"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.text import row_key
from playmart.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
RANK_BUCKETS = 1 << 11
MOST_BROADCAST = 50_000_000  # bytes of the table of sources up to which it is broadcast


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """How many words each source gives to the mix.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources
    in code-point order, NULL last, take the weights in turn and share the sum
    of all sizes by them. A target stops at ``max_repeats`` times the source's
    size, and what is left over is shared by weight among the others until
    none is above. Adds ``target``.

    With the sources in order of the share at which they fill up, those that
    do fill up come first. The common share per weight is then the one of the
    first source that doesn't."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (max_repeats * F.col("source_size")).alias("most"),
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    shares = weighed.select(
        "*",
        F.row_number().over(order).alias("place"),
        (
            (F.sum("source_size").over(everything) - F.sum("most").over(to_here) + F.col("most"))
            / (F.sum("weight").over(everything) - F.sum("weight").over(to_here) + F.col("weight"))
        ).alias("share"),
    )
    fits = F.col("share") * F.col("weight") <= F.col("most")
    common = F.min_by(F.when(fits, F.col("share")), F.when(fits, F.col("place"))).over(everything)
    return shares.select(
        "source", "source_size", F.least("most", common * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    A source whose target is ``r`` times its size takes every document
    ``floor(r)`` times for certain. The rest of the target comes from Pareto
    sampling: documents are ranked by their random odds over their inclusion
    odds and taken in this order until the missing words are reached, to within
    half a document. Inclusion odds are those of ``r - floor(r)``, times the
    document's size over the mean size in its source: of two documents, the one
    with more context for its words is more likely to come once more.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies``, ``taken`` (``copies`` times ``size``) and ``row_key``, a hash of
    id and text, one row per row of ``docs``. NULL and blank texts have size 0, and a NULL source is a source.
    Random numbers come from a hash of id, text and ``seed``, so a rerun takes
    the same documents. Other columns are ignored.
    """
    content = F.col(f"`{text}`")
    sized = materialize(
        docs.select(
            F.col(f"`{doc_id}`").alias("id"),
            F.col(f"`{source}`").alias("source"),
            F.coalesce(F.regexp_count(content, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            row_key(F.col(f"`{doc_id}`"), content).alias("key"),
        ),
        "document-sizes",
    )
    totals = materialize(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean")), "source-sizes"
    )
    # one row per source: documents stay where they are as long as that is little
    name_bytes = totals.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 100)).first()[0] or 0
    small = F.broadcast if name_bytes <= MOST_BROADCAST else lambda rows: rows
    repeats = F.round(F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size")), 9)
    targets = source_targets(totals, weights, max_repeats).select(
        "*", F.when(F.col("source_size") > 0, repeats).otherwise(0.0).alias("repeats")
    ).join(totals.select(F.col("source").alias("name"), "mean"), F.col("source").eqNullSafe(F.col("name"))).select(
        "name", "source_size", "target", "mean", F.floor("repeats").alias("certain"),
        (F.col("repeats") - F.floor("repeats")).alias("chance"),
    )
    targets = small(materialize(targets, "source-targets"))

    draw = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    inclusion = F.col("chance") / (1 - F.col("chance")) * F.col("size") / F.col("mean")
    rank = F.when((F.col("chance") > 0) & (F.col("size") > 0), draw / (1 - draw) / inclusion)
    ranked = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "key", "size", "source", "source_size", "target", "certain",
        (F.col("chance") * F.col("source_size")).alias("missing"), rank.alias("rank"),
    ).withColumn("bucket", (F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS).cast("int"))

    # the words before each bucket show which one of a source's buckets holds the cut
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranked.where("missing > 0 and rank is not null")
        .groupBy("source", "bucket", "missing")
        .agg(F.sum("size").alias("words"))
        .withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("ahead < missing and ahead + words >= missing")
        .select(F.col("source").alias("name"), F.col("bucket").alias("cut"), "ahead")
    )
    placed = ranked.join(small(cuts), F.col("source").eqNullSafe(F.col("name")), "left")
    at_cut = F.coalesce(F.col("bucket") == F.col("cut"), F.lit(False))
    up_to_here = Window.partitionBy("source").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("ahead") + F.sum("size").over(up_to_here) - F.col("size") / 2
    picked = placed.where(~at_cut).withColumn("extra", F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False))).unionByName(
        placed.where(at_cut).withColumn("extra", middle <= F.col("missing"))
    )
    copies = F.col("certain") + F.col("extra").cast("int")
    return picked.select(
        F.col("id").alias(doc_id),
        F.col("source"),
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"),
        F.col("key").alias("row_key"),
    )
