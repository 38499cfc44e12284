"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``d`` bits (``d`` even) meet in the
middle: some 64-bit value differs from each of them in at most ``d / 2`` bits.
Every fingerprint therefore emits all values within half the distance; equal
values bring near fingerprints together in one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.components import connected_components
from playmart.llm.text import row_key
from playmart.sources.scratch import materialize

BITS = 64
SEED = 42
_BLOCK = 100_000  # shingles hashed at a time


def simhash(text: bytes | None, shingle_length: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit integer.

    Words are runs of non-white-space after lower-casing A-Z. Each shingle of
    ``shingle_length`` words, repeats included, is hashed (a shorter text is
    one shingle); a bit is set if it is set in over half of the hashes. A text
    without words has fingerprint zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_length, len(words))
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    hashed = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _BLOCK):
        spans = zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK])
        hashes = np.array([hashed(line[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def _fingerprint_udf(shingle_length: int) -> Callable:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_length) for x in texts], dtype="int64")

    return fingerprint


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_length: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by ``max_distance`` or
    fewer differing bits, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits), ``component_id``, the smallest id of the group, and ``row_key``,
    which tells rows apart that share an id but not a text. NULL, empty and
    blank texts have fingerprint zero and link like any other. A row with
    a NULL id gets its fingerprint, links nothing and has a NULL component.
    Rows that share an id count as one document. Other columns are ignored.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: each side emits all values within half of it")
    hashed = materialize(
        docs.select(
            F.col(f"`{doc_id}`").alias("id"),
            _fingerprint_udf(shingle_length)(F.col(f"`{text}`").cast("binary")).alias("fp"),
            row_key(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("row_key"),
        ),
        "fingerprints",
    )
    # equal fingerprints need no search: the smallest id stands for them
    first = hashed.where("id is not null").groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(_links(first, max_distance))
    groups = first.join(roots, first["first"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "first").alias("component_id")
    )
    return hashed.join(groups, "fp", "left").select(
        F.col("id").alias(doc_id),
        F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
        "row_key",
    )


def _links(first: DataFrame, max_distance: int) -> DataFrame:
    """Links that join every group of near fingerprints.

    All fingerprints that emit one value lie within ``max_distance`` of each
    other, so linking each to the smallest of them loses no connection; one
    value has at most as many emitters as a ball has points, whatever the data."""
    masks = [
        sum(1 << i for i in bits) - (1 << BITS if BITS - 1 in bits else 0)
        for n in range(max_distance // 2 + 1)
        for bits in combinations(range(BITS), n)
    ]
    emitted = first.select("*", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        F.col("fp").bitwiseXOR(F.col("mask")).alias("middle"), "fp", "first"
    )
    hub = F.min(F.struct("first", "fp")).over(Window.partitionBy("middle"))
    return (
        emitted.select("fp", "first", hub.alias("hub"))
        .where(F.col("first") != F.col("hub.first"))
        .distinct()
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub.fp"))) <= max_distance)
        .select("first", F.col("hub.first").alias("smallest"))
    )
