"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type, the ends of each link;
    self-links and links with a NULL end are ignored. Returns ``node`` and
    ``root``, one row per node that has a link and isn't itself the root.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours to the
    smallest of them. Chains shorten by a factor in every round, so the
    number of rounds grows with the logarithm of the longest chain. Every
    round is checkpointed to the shared folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
        .checkpoint()
    )
    before = None
    for _ in range(MAX_ROUNDS):
        signature = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if signature == before or signature[0] == 0:
            return stars.select("node", F.col("low").alias("root"))
        before = signature
        stars = _small_star(_large_star(stars)).checkpoint()
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _large_star(stars: DataFrame) -> DataFrame:
    ends = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = ends.groupBy("node").agg(F.min("low").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    return (
        ends.join(smallest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("node").agg(F.min("low").alias("least"))
    return (
        stars.join(smallest, "node")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
        .unionByName(smallest.withColumnRenamed("least", "low"))
        .distinct()
    )
