"""Sharding by a hierarchical weighted hash tree.

Shards hang in a tree of regions and racks. At every level a document draws
one number per child from a hash of its id and the child's name, weighted by
the child's capacity, and descends into the winner. A child's draw depends on
nothing but its own name and weight: when one weight grows, documents move
only into that child, and everything below the other children stays put.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.scratch import materialize

ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard; only shards carry a number and a capacity."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    capacity: float = 1.0

    @property
    def weight(self) -> float:
        return sum(x.weight for x in self.children) if self.children else self.capacity


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """``regions`` x ``racks`` x ``shards`` shards of equal capacity, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node("", tuple(
        Node(f"region {i}", tuple(
            Node(f"rack {i}.{j}", tuple(Node(f"shard {n}", shard=n) for n in (next(number) for _ in range(shards))))
            for j in range(racks)
        ))
        for i in range(regions)
    ))


def shard_count(tree: Node) -> int:
    return sum(map(shard_count, tree.children)) if tree.children else 1


def add_shard(tree: Node, capacity: float = 1.0) -> Node:
    """The tree with one more shard, which opens a region of its own. All
    other weights stay, so documents move into the new shard and nowhere else."""
    n = shard_count(tree)
    region = Node(f"region of {n}", (Node(f"rack of {n}", (Node(f"shard {n}", shard=n, capacity=capacity),)),))
    return Node(tree.name, (*tree.children, region))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` belongs to: at each level the child with the
    smallest exponential draw, divided by its weight, wins."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])

    def draw(child: Node) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return -F.log(uniform) / F.lit(float(child.weight))

    winner = F.array_min(F.array(*[F.struct(draw(x), F.lit(i)) for i, x in enumerate(tree.children)]))["col2"]
    *others, last = tree.children
    shard = F
    for i, child in enumerate(others):
        shard = shard.when(winner == i, shard_of(key, child))
    return shard.otherwise(shard_of(key, last))


def assign_shards(
    docs: DataFrame, tree: Node, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """The shard of each document and its place in the shard.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``, the
    shard if the tree had one more. One row comes out per row of ``docs``.
    Rows with equal ids share a shard, as do all with a NULL id; a NULL text
    has size 1 and the checksum of an empty one. Columns in ``keep`` follow,
    with ``kept_`` before a name that is taken; others are ignored.

    Slots need no sort of a whole shard: each shard is dealt into random
    blocks, rows are numbered in their block, and the blocks' row counts give
    where each one starts. Copies of a document thus lie apart.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key = F.col(f"`{doc_id}`")
    placed = materialize(
        docs.select(
            key.alias("id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, add_shard(tree)).alias("grown_shard"),
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept") if keep else F.lit(None).alias("kept"),
            F.xxhash64(F.monotonically_increasing_id()).alias("order"),
        ),
        "sharded",
    )
    blocks = placed.count() // ROWS_PER_BLOCK + 1
    placed = placed.withColumn("block", F.pmod("order", F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order"))
    own = {doc_id, "size", "text_crc32", "shard", "slot", "grown_shard"}
    return (
        placed.withColumn("place", place)
        .join(starts, ["shard", "block"])
        .select(
            F.col("id").alias(doc_id), "size", "text_crc32", "shard",
            (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard",
            *[F.col("kept")[c].alias(f"kept_{c}" if c in own else c) for c in keep],
        )
    )
