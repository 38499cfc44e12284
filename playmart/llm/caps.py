"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it accepts the vectors inside a cap around it. Two
close vectors share most of their caps' area, so with enough random filters
they share one, while far vectors hardly ever do. Filters form a product code:
each is a pair of code words, one per half of the (randomly rotated) vector, so
the filters that accept a vector are decoded from two short score lists. One
code misses some pairs, more of them the more filters it has. Several codes with
rotations of their own are used, as many as the wanted recall takes.

Vectors that all point in similar directions, as text embeddings often do, would
crowd into few caps. Filters are then laid around their mean instead of zero,
where that takes fewer comparisons for the same recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from playmart.llm.components import connected_components
from playmart.sources.scratch import materialize

SIGNS = 128
LEAST_SIZE = 16  # shorter vectors are filled up with zeros, which changes no cosine
TRIALS = 1000  # pairs on which a code is tried, and vectors from which a center is found
MOST_CODES = 40  # with which filters around a center are tried


@dataclass(frozen=True)
class Filters:
    """Codes of ``words`` ** 2 filters that each accept the share ``accepted / words ** 2``
    of random vectors, so that a vector passes ``accepted`` filters of a code on average."""

    words: int
    accepted: float

    @staticmethod
    def for_rows(rows: int, accepted: float) -> "Filters":
        """As many filters as keep the number of random vectors per filter the same."""
        return Filters(max(64, int((4 * accepted * rows) ** 0.5 / 8) + 1), accepted)


@lru_cache(maxsize=32)
def _code(size: int, words: int, code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation, and unit code words for each half of a vector."""
    random = np.random.default_rng([size, code])
    rotation, _ = np.linalg.qr(random.normal(size=(size, size)))
    halves = [random.normal(size=(words, n)) for n in (size // 2, size - size // 2)]
    first, second = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12) for x in halves)
    return rotation, first, second


@lru_cache(maxsize=8)
def _cap(size: int, share: float) -> float:
    """The cosine at which a cap holds ``share`` of the unit sphere in ``size`` dimensions."""
    cosines = np.linspace(1, 0, 100_001)
    area = np.cumsum((1 - cosines**2) ** ((size - 3) / 2)) if size > 2 else np.arccos(cosines)
    return float(cosines[np.searchsorted(area / area[-1] / 2, share)])


def _passed(vector: np.ndarray, filters: Filters, code: int) -> np.ndarray:
    """The numbers of all filters of one code whose cap holds the unit vector ``vector``."""
    rotation, first, second = _code(len(vector), filters.words, code)
    turned = rotation @ vector
    half = first.shape[1]
    one, two = first @ turned[:half], second @ turned[half:]
    least = _cap(len(vector), filters.accepted / filters.words**2) * 2**0.5
    order = np.argsort(-two)
    ranked = -two[order]
    able = np.flatnonzero(one + two[order[0]] >= least)
    passed = np.searchsorted(ranked, one[able] - least, side="right")
    return np.concatenate([np.zeros(0, np.int64), *(i * filters.words + order[:n] for i, n in zip(able, passed))])


@lru_cache(maxsize=32)
def codes_needed(size: int, filters: Filters, threshold: float, missed: float) -> int:
    """How many codes miss at most the share ``missed`` of the pairs with a cosine of ``threshold``.

    Codes are independent, so the shares that they miss multiply. What one
    misses is counted on random pairs, plus a standard deviation."""
    random = np.random.default_rng(size)
    lost = 0
    for _ in range(TRIALS):
        one, other = np.linalg.qr(random.normal(size=(size, 2)))[0].T
        two = threshold * one + (1 - threshold**2) ** 0.5 * other
        lost += not np.intersect1d(_passed(one, filters, 0), _passed(two, filters, 0)).size
    share = min(lost + lost**0.5 + 1, TRIALS - 1) / TRIALS
    return max(1, math.ceil(math.log(missed) / math.log(share)))


def _padded(vector: np.ndarray) -> np.ndarray:
    return np.pad(vector, (0, max(0, LEAST_SIZE - len(vector))))


def passed_filters(vector: np.ndarray, filters: Filters, codes: int) -> np.ndarray:
    """The numbers of the filters that the unit vector ``vector`` passes, over the first ``codes`` codes."""
    vector = _padded(vector)
    return np.concatenate([_passed(vector, filters, i) + i * filters.words**2 for i in range(codes)])


@dataclass(frozen=True)
class Search:
    """Filters, and the center around which they are laid for vectors of its
    length. Those of other lengths are searched around zero."""

    filters: Filters
    threshold: float
    missed: float
    center: np.ndarray | None = None
    codes: int = 0  # around the center

    @staticmethod
    def for_vectors(sample: np.ndarray, rows: int, accepted: float, threshold: float, missed: float) -> "Search":
        """The cheaper search for ``rows`` vectors like the unit vectors in
        ``sample``: around their mean or around zero."""
        plain = Search(Filters.for_rows(rows, accepted), threshold, missed)
        if not len(sample) or np.sum(sample.mean(axis=0) ** 2) < 0.05:
            return plain
        moved = plain._around(sample.mean(axis=0), sample)
        return moved if moved and moved.comparisons(sample, rows) < plain.comparisons(sample, rows) else plain

    def _around(self, center: np.ndarray, sample: np.ndarray) -> "Search | None":
        """This search around ``center``, with as many codes as find partners
        made for the vectors in ``sample``; None if ``MOST_CODES`` don't."""
        random = np.random.default_rng(sample.shape[1])
        aside = random.normal(size=sample.shape)
        aside -= np.sum(aside * sample, axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners = self.threshold * sample + (1 - self.threshold**2) ** 0.5 * aside
        lost = [(_padded(_unit(a - center)), _padded(_unit(b - center))) for a, b in zip(sample, partners)]
        for code in range(MOST_CODES):
            lost = [x for x in lost if not np.intersect1d(*(_passed(y, self.filters, code) for y in x)).size]
            if len(lost) <= self.missed * len(sample):
                return Search(self.filters, self.threshold, self.missed, center, code + 1)
        return None

    def passed(self, vector: np.ndarray) -> np.ndarray:
        """The numbers of the filters that the unit vector ``vector`` passes."""
        if self.center is not None and len(vector) == len(self.center):
            return passed_filters(_unit(vector - self.center), self.filters, self.codes)
        return passed_filters(vector, self.filters, codes_needed(max(len(vector), LEAST_SIZE), self.filters, self.threshold, self.missed))

    def comparisons(self, sample: np.ndarray, rows: int) -> float:
        """About how many filters ``rows`` vectors like those in ``sample`` pass
        together, and how many pairs meet in them."""
        passed = np.concatenate([self.passed(x) for x in sample])
        met = np.unique(passed, return_counts=True)[1].astype(float)
        more = rows / len(sample)
        return more * len(passed) + more**2 * (met * (met - 1) / 2).sum()


def _unit(vector: np.ndarray) -> np.ndarray:
    """``vector`` at length 1, however small or large its numbers are."""
    vector = np.asarray(vector, np.float64)
    vector = vector / (np.abs(vector).max() or 1.0)
    return vector / (np.linalg.norm(vector) or 1.0)


def sign_sketch(vector: np.ndarray) -> list[int]:
    """On which side of ``SIGNS`` random planes ``vector`` lies, as 64-bit integers."""
    planes = _planes(len(vector))
    return np.packbits(planes @ vector > 0).view(">i8").tolist()


@lru_cache(maxsize=8)
def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(size + 1).normal(size=(SIGNS, size))


def most_signs(threshold: float) -> int:
    """Signs in which vectors at the threshold differ, plus six standard deviations."""
    share = math.acos(threshold) / math.pi
    return math.ceil(SIGNS * share + 6 * (SIGNS * share * (1 - share)) ** 0.5)


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors of doubles that aren't zero."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, z: s + z)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    accepted: float = 30.0,
    missed: float = 0.005,
) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of at least
    ``threshold``, directly or through others.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id of the group) and ``kept``
    (whether the row has this id). Vectors that are NULL or zero or hold a NULL
    or non-finite number, and those with a NULL label or id, link with nothing;
    vectors of different lengths aren't compared. Equal vectors are searched as
    one; an id given to several vectors has the links of all of them. Each found pair is verified in double precision, so no link is wrong.
    A pair at the threshold is missed with a probability of at most about
    ``missed``, whatever the number of rows, and a closer one more rarely.
    ``accepted`` is the mean number of filters per vector and code. Where the
    filters are laid is decided on ``TRIALS`` vectors; all are searched. Other
    columns are ignored.
    """
    numbers = F.col(f"`{embedding}`").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(numbers, lambda x: x != 0) & F.col(f"`{label}`").isNotNull() & F.col(f"`{vec_id}`").isNotNull()
    rows = vectors.select(
        F.col(f"`{vec_id}`").alias("id"),
        F.when(usable, F.struct(F.col(f"`{label}`").alias("label"), F.col(f"`{embedding}`").alias("vector"))).alias("value"),
    )
    # the smallest id stands for all equal vectors
    distinct = materialize(
        rows.where("value is not null").groupBy("value").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    length = F.size("value.vector")
    common = distinct.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    tried = distinct.where(length == (common["length"] if common else 0)).orderBy(F.xxhash64("id"), "id").limit(TRIALS)
    sample = np.array([_unit(r.vector) for r in tried.select("value.vector").collect()])
    search = Search.for_vectors(sample, distinct.count(), accepted, threshold, missed)

    @F.pandas_udf("filters array<long>, signs array<long>")
    def decode(batch: pd.Series) -> pd.DataFrame:
        units = [_unit(v) for v in batch]
        return pd.DataFrame({"filters": [search.passed(x) for x in units], "signs": [sign_sketch(x) for x in units]})

    caps = distinct.select(
        "id", F.xxhash64("value.label", F.size("value.vector")).alias("kind"), decode("value.vector").alias("found")
    ).select("id", "kind", F.col("found.signs")[0].alias("sign0"), F.col("found.signs")[1].alias("sign1"), F.explode("found.filters").alias("filter"))
    a, b = caps.alias("a"), caps.alias("b")
    met = (F.col("a.kind") == F.col("b.kind")) & (F.col("a.filter") == F.col("b.filter")) & (F.col("a.id") < F.col("b.id"))
    # far vectors that meet in a filter by chance differ in many signs
    apart = sum(F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) for x in ("sign0", "sign1"))
    pairs = a.join(b, met & (apart <= most_signs(threshold))).select(F.col("a.id").alias("first"), F.col("b.id").alias("second")).distinct()

    # squares of very small or large doubles would leave their range
    vector, top = F.col("value.vector"), F.array_max(F.transform("value.vector", F.abs))
    if vectors.schema[embedding].dataType.elementType == DoubleType():
        vector = F.when(top.between(1e-100, 1e100), vector).otherwise(F.transform(vector, lambda x: x / top))

    def end(name: str) -> DataFrame:
        value = F.struct("value.label", vector.alias("vector"))
        return distinct.select(F.col("id").alias(f"{name}_id"), value.alias(f"{name}_value"), F.col("copies").alias(f"{name}_copies"))

    one, two = F.col("first_value"), F.col("second_value")
    same_kind = (one["label"] == two["label"]) & (F.size(one["vector"]) == F.size(two["vector"]))
    near = cosine(one["vector"].cast("array<double>"), two["vector"].cast("array<double>")) >= threshold
    links = materialize(
        pairs.join(end("first"), F.col("first") == F.col("first_id"))
        .join(end("second"), F.col("second") == F.col("second_id"))
        .where(same_kind & near)
        .select("first", "second", "first_copies", "second_copies"),
        "vector-links",
    )
    linked = (
        links.select(F.col("first").alias("node"), F.col("second_copies").alias("others"))
        .unionByName(links.select(F.col("second").alias("node"), F.col("first_copies").alias("others")))
        .groupBy("node").agg(F.sum("others").alias("others"))
    )
    roots = connected_components(links.select("first", "second")).withColumnRenamed("node", "member")
    groups = (
        distinct.join(linked, F.col("id") == F.col("node"), "left")
        .join(roots, F.col("id") == F.col("member"), "left")
        .select(
            "value",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    return rows.join(groups, "value", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.coalesce("root", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
