"""Document likelihood under a subword lattice.

A word's probability is the sum over all ways to segment it into pieces of an
existing vocabulary. The pieces' weights start from the vocabulary's ranks and
are re-estimated once over the distinct words of the training documents.
Whole words seen in training are further edges of the lattice, weighted by
their counts; the pieces share the mass that discounting takes from them.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.text import ascii_lower, fold
from playmart.llm.vocabulary import read_ranks
from playmart.sources.scratch import materialize

SPACE = r"[\x20\x09-\x0D]+"
BASE = 0x9E3779B97F4A7C15  # of the 64-bit hash by which pieces are looked up
DISCOUNT = 0.5
COMMON = 2e-6  # share of all tokens that makes a word common: at most 1 / COMMON words are
WHOLE, START, MIDDLE, END = range(4)  # where in a word a piece stands
_WORDS = 5_000  # words scored at a time
_STEP = 1_000  # letters of these words whose pieces are held at a time


def lattice_pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """The vocabulary's pieces by rank: A-Z in lower case, without the leading
    space; all single bytes are among them."""
    space = string.whitespace.encode()
    pieces = (token.removeprefix(b" ").lower() for token in sorted(ranks, key=ranks.get))
    usable = (x for x in pieces if x and not any(c in space for c in x))
    return [*dict.fromkeys([*usable, *(bytes([i]) for i in range(256))])]


def starting_weights(n: int) -> np.ndarray:
    """Log weights by rank, as frequencies fall with it; equal for the four places."""
    weights = 1 / (np.arange(n) + 100.0)
    return np.tile(np.log(weights / weights.sum() / 2), (4, 1))


class Lattice:
    """All segmentations of words into pieces; words of one length together."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.n = len(pieces)
        self.weights = np.column_stack([weights, np.full(4, -np.inf)])  # the last column: no such piece
        self.tables = {}  # for each size of pieces their sorted hashes, and which pieces these are
        for size, rows in _by_length(pieces):
            keys = _sums(_letters(pieces, rows, size))[size]
            known, ids = self.tables.get(size, (keys[:0], rows[:0]))
            keys, ids = np.concatenate([known, keys]), np.concatenate([ids, rows])
            order = np.argsort(keys)
            self.tables[size] = keys[order], ids[order]

    def _edges(self, sums: np.ndarray, places: range, at_end: bool) -> dict[tuple[int, int], tuple[np.ndarray, int]]:
        """The piece between each two places of each word, and where it stands,
        for pieces that end (``at_end``) or start at one of ``places``.
        Places between which no word has a piece are left out."""
        length, edges = len(sums) - 1, {}
        for size, (keys, ids) in self.tables.items():
            back = size if at_end else 0
            first, last = max(0, places.start - back), min(places.stop - back, length - size + 1)
            if first >= last:
                continue
            values = sums[first + size : last + size] - sums[first:last] * np.uint64(pow(BASE, size, 1 << 64))
            at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
            found = np.where(keys[at] == values, ids[at], self.n)
            for row in np.flatnonzero((found < self.n).any(axis=1)).tolist():
                i, j = first + row, first + row + size
                place = (WHOLE if j == length else START) if i == 0 else (END if j == length else MIDDLE)
                edges[i, j] = found[row], place
        return edges

    def _forward(self, sums: np.ndarray) -> np.ndarray:
        total = np.full(sums.shape, -np.inf)
        total[0] = 0
        for start in range(1, len(sums), _STEP):
            places = range(start, min(start + _STEP, len(sums)))
            edges = self._edges(sums, places, at_end=True)
            for j in places:
                ways = [total[i] + self.weights[edges[i, j][1], edges[i, j][0]] for i in (j - size for size in self.tables) if (i, j) in edges]
                total[j] = np.logaddexp.reduce(ways, axis=0)
        return total

    def score(self, words: list[bytes]) -> np.ndarray:
        """The natural logarithm of each word's summed probability."""
        scores = np.empty(len(words))
        for length, rows in _by_length(words):
            scores[rows] = self._forward(_sums(_letters(words, rows, length)))[length]
        return scores

    def expect(self, words: list[bytes], counts: np.ndarray) -> None:
        """Adds to ``counts`` (4 places x pieces) how often each piece is expected in ``words``."""
        for length, rows in _by_length(words):
            sums = _sums(_letters(words, rows, length))
            forward = self._forward(sums)
            back = np.full_like(forward, -np.inf)
            back[length] = -forward[length]
            for stop in range(length, 0, -_STEP):
                places = range(max(0, stop - _STEP), stop)
                edges = self._edges(sums, places, at_end=False)
                used, amounts = defaultdict(list), defaultdict(list)
                for i in reversed(places):
                    ways = []
                    for j in (i + size for size in self.tables):
                        if (i, j) in edges:
                            ids, place = edges[i, j]
                            ways.append(self.weights[place, ids] + back[j])
                            used[place].append(ids)
                            amounts[place].append(np.exp(forward[i] + ways[-1]))
                    back[i] = np.logaddexp.reduce(ways, axis=0)
                for place, ids in used.items():
                    counts[place] += np.bincount(np.concatenate(ids), np.concatenate(amounts[place]), self.n + 1)[: self.n]


def _by_length(words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        most = max(1, _WORDS * 12 // int(length))
        for i in range(0, len(rows), most):
            yield int(length), rows[i : i + most]


def _letters(words: list[bytes], rows: np.ndarray, length: int) -> np.ndarray:
    return np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(-1, length)


def _sums(letters: np.ndarray) -> np.ndarray:
    """The hash of each word's first 0, 1, 2 ... letters, from which that of any part follows."""
    sums = np.zeros((letters.shape[1] + 1, len(letters)), np.uint64)
    for i in range(letters.shape[1]):
        sums[i + 1] = sums[i] * np.uint64(BASE) + letters[:, i] + np.uint64(1)
    return sums


def fit_weights(words: DataFrame, pieces: list[bytes]) -> np.ndarray:
    """Log weights of the pieces from one expectation pass over the distinct
    words in column ``word``. The first piece of a word, and the later ones,
    are distributions of their own."""
    spark = words.sparkSession
    shared = spark.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(shared.value, starting_weights(len(shared.value)))
        counts = np.zeros((4, lattice.n))
        for batch in batches:
            lattice.expect(batch["word"].tolist(), counts)
        place, piece = np.nonzero(counts)
        yield pd.DataFrame({"place": place, "piece": piece, "uses": counts[place, piece]})

    found = (
        words.select("word").mapInPandas(expect, "place long, piece long, uses double")
        .groupBy("place", "piece").agg(F.sum("uses").alias("uses")).toPandas()
    )
    counts = np.full((4, len(pieces)), 0.01)
    counts[found["place"], found["piece"]] += found["uses"]
    for places in ([WHOLE, START], [MIDDLE, END]):
        counts[places] /= counts[places].sum()
    return np.log(counts)


def score_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", held_out_fold: int = 1, rank_file: str | None = None
) -> DataFrame:
    """The log10 probability of every document, learned from those outside of one fold.

    A document is its words, A-Z in lower case, and an end. Returns the id,
    ``held_out``, ``n_tokens`` and ``n_known`` (those that training documents
    hold), ``train_tokens``, ``base_score`` (a smoothed word unigram) and
    ``score`` (the lattice), one row per row of ``docs``. A NULL, empty or
    blank text is an end alone. A NULL id belongs to fold 0. Rows equal in id
    and text get equal results. Other columns are ignored.

    Common words, of which there can be at most ``1 / COMMON``, are looked up
    where the documents are; only the rest is joined by word.
    """
    spark = docs.sparkSession
    content, key = F.col(f"`{text}`"), F.col(f"`{doc_id}`")
    train = fold(key) != held_out_fold
    spoken = docs.select(train.cast("long").alias("train"), F.explode(F.split(ascii_lower(content), SPACE)).alias("word"))
    words = materialize(
        spoken.where("word != ''").groupBy("word").agg(F.sum("train").alias("seen"), F.count("*").alias("uses"))
        .select(F.col("word").cast("binary").alias("word"), "seen", "uses"),
        "word-counts",
    )
    ends = docs.where(train).count()
    seen, uses, types = (x or 0 for x in words.agg(F.sum("seen"), F.sum("uses"), F.count_if(F.col("seen") > 0)).first())
    train_tokens = seen + ends
    distinct = types + (ends > 0)
    base = lambda c: F.log10((c + 0.5) / (train_tokens + 0.5 * (distinct + 1)))

    pieces = lattice_pieces(read_ranks(rank_file))
    model = spark.sparkContext.broadcast((pieces, fit_weights(words.where("seen > 0"), pieces)))

    @F.pandas_udf("double")
    def lattice(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        whole = Lattice(*model.value)
        for batch in batches:
            yield pd.Series(whole.score(batch.tolist()), dtype="float64")

    spare, mass = DISCOUNT * types + 1, train_tokens + 1.5
    own = F.greatest(F.col("seen") - DISCOUNT, F.lit(0.0))
    # for words whose segmentations underflow a double, the logarithm is kept apart
    blend = F.when(own > 0, F.log10(own + spare * F.exp("pieces"))).otherwise(math.log10(spare) + F.col("pieces") / math.log(10))
    scored = materialize(
        words.withColumn("pieces", lattice("word")).select(
            "word", "uses", (F.col("seen") > 0).cast("long").alias("known"),
            base(F.col("seen")).alias("base"), (blend - math.log10(mass)).alias("score"),
        ),
        "word-scores",
    )
    frequent = scored.where(F.col("uses") >= max(2, COMMON * uses)).toPandas()
    common = spark.sparkContext.broadcast(
        ({w: i for i, w in enumerate(frequent["word"])}, frequent[["known", "base", "score"]].to_numpy(float))
    )

    @F.pandas_udf("n_words long, known double, base double, score double, rest array<binary>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        places, values = common.value
        rows = []
        for x in texts:
            spoken = x.lower().split() if x else []
            at = [places.get(w, -1) for w in spoken]
            found = np.array([i for i in at if i >= 0], np.int64)
            rows.append((len(spoken), *values[found].sum(axis=0), [w for w, i in zip(spoken, at) if i < 0]))
        return pd.DataFrame(rows, columns=["n_words", "known", "base", "score", "rest"])

    # row numbers are fixed once the rows are written
    read = materialize(
        docs.select(key.alias("id"), F.monotonically_increasing_id().alias("row"), look_up(content.cast("binary")).alias("found"))
        .select("id", "row", "found.*"),
        "documents-by-word",
    )
    # a 64-bit hash stands for the word, which halves what is shuffled
    rare = (
        read.select("row", F.explode("rest").alias("word")).select("row", F.xxhash64("word").alias("hash"))
        .join(scored.select(F.xxhash64("word").alias("hash"), "known", "base", "score"), "hash")
        .groupBy("row")
        .agg(*[F.sum(x).alias(f"rare_{x}") for x in ("known", "base", "score")])
    )
    end = {
        "known": F.lit(int(ends > 0)), "base": base(F.lit(ends)), "score": F.lit(math.log10((ends + 0.5) / mass)),
    }
    total = lambda x: F.col(x) + F.coalesce(f"rare_{x}", F.lit(0)) + end[x]
    return (
        read.drop("rest").join(rare, "row", "left")
        .select(
            F.col("id").alias(doc_id),
            (fold(F.col("id")) == held_out_fold).alias("held_out"),
            (F.col("n_words") + 1).alias("n_tokens"),
            total("known").cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            total("base").alias("base_score"),
            total("score").alias("score"),
        )
    )
