"""Document quality from random-indexing word vectors and a small network."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.text import fold

BUCKETS = 1 << 14  # of words, by hash
SIZE = 32  # numbers in a word vector
ENTRIES = 8  # of them that aren't 0 in an index vector
REACH = 2  # words on each side that make a word's context
HIDDEN = 32
_TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
_BLOCK = 50_000  # words pooled at a time


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector of -1, 0 and 1 for each bucket of words."""
    random = np.random.default_rng(7)
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    places = random.random((BUCKETS, SIZE)).argsort(axis=1)[:, :ENTRIES]
    np.put_along_axis(vectors, places, random.choice(np.float32([-1, 1]), (BUCKETS, ENTRIES)), axis=1)
    return vectors


def word_buckets(text: bytes | None) -> np.ndarray:
    """The buckets of a text's words and runs of other signs, A-Z in lower case."""
    tokens = _TOKEN.findall(text.lower()) if text else []
    return np.fromiter(map(crc32, tokens), np.uint32, len(tokens)) % BUCKETS


def add_contexts(contexts: np.ndarray, index: np.ndarray, texts: list[np.ndarray]) -> None:
    """Adds to each word's vector the index vectors of the words around it in
    its text. ``contexts`` and ``index`` have a column per bucket; ``index`` ends
    with one of zeros, which stands between texts."""
    apart = np.full(REACH, BUCKETS, np.uint32)
    words = np.concatenate([x for text in texts for x in (text, apart)])
    for total, numbers in zip(contexts, index):
        own = numbers[words]
        near = np.zeros_like(own)
        for step in range(1, REACH + 1):
            near[step:] += own[:-step]
            near[:-step] += own[step:]
        total += np.bincount(words, near, BUCKETS + 1)[:BUCKETS]


def gather_contexts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Each bucket's context vector over all texts, scaled to length 1. Tasks
    add up arrays of fixed size, which are added in a tree. Sums are of whole
    numbers, so they don't depend on the order."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = np.hstack([index_vectors().T, np.zeros((SIZE, 1))])
        contexts, waiting, size = np.zeros((SIZE, BUCKETS)), [], 0
        for batch in batches:
            for value in batch["text"]:
                words = word_buckets(value)
                for start in range(0, len(words), _BLOCK):
                    # the few pairs across the blocks of a long text are left out
                    waiting.append(words[start : start + _BLOCK])
                    size += len(waiting[-1])
                    if size >= _BLOCK:
                        add_contexts(contexts, index, waiting)
                        waiting, size = [], 0
        if waiting:
            add_contexts(contexts, index, waiting)
        yield pd.DataFrame({"contexts": [contexts.tobytes()]})

    parts = docs.select(F.col(f"`{text}`").cast("binary").alias("text")).mapInPandas(gather, "contexts binary")
    arrays = parts.rdd.map(lambda row: np.frombuffer(row[0]).reshape(SIZE, BUCKETS))
    contexts = arrays.treeReduce(np.add, depth=4).T if arrays.getNumPartitions() else np.zeros((BUCKETS, SIZE))
    return (contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def pool(words: np.ndarray, index: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """A document's vector: the mean of its words' context vectors, the mean
    product of neighbouring words' index vectors (high where words repeat) and
    the logarithm of its length."""
    mean, pairs = np.zeros(SIZE), np.zeros(SIZE)
    for start in range(0, len(words), _BLOCK):
        block = words[start : start + _BLOCK + 1]
        mean += contexts[block[:_BLOCK]].sum(axis=0)
        own = index[block]
        pairs += (own[1:] * own[:-1]).sum(axis=0)
    return np.concatenate([mean / max(1, len(words)), pairs / max(1, len(words) - 1), [np.log1p(len(words))]])


@dataclass
class QualityModel:
    """Word vectors, and a network of two layers over pooled documents."""

    contexts: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of ``features``."""
        _, logit = _forward((features - self.center) / self.spread, self.layers)
        return 1 / (1 + np.exp(-np.clip(logit / self.temperature, -500, 500)))


def _forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def _loss(logit: np.ndarray, good: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(good > 0, -logit, logit))))


def train_network(features: np.ndarray, good: np.ndarray, contexts: np.ndarray, steps: int = 600) -> QualityModel:
    """Fits the network on four fifths of the rows with Adam and its temperature
    on the rest. Without rows of both labels the score is the share of good
    rows, a half if there are none."""
    center, spread = np.zeros(features.shape[1]), np.ones(features.shape[1])
    if len({*good.tolist()}) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        still = (np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
        return QualityModel(contexts, center, spread, still, 1.0)
    center, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - center) / spread
    random = np.random.default_rng(11)
    aside = random.random(len(x)) < 0.2
    if len({*good[~aside].tolist()}) < 2 or not aside.any():
        aside[:] = False
    fit, target = x[~aside], good[~aside]
    params = [
        random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(()),
    ]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        hidden, logit = _forward(fit, tuple(params))
        error = (1 / (1 + np.exp(-np.clip(logit, -500, 500))) - target) / len(fit)
        back = np.outer(error, params[2]) * (1 - hidden**2)
        slopes = [fit.T @ back + 1e-3 * params[0], back.sum(axis=0), hidden.T @ error + 1e-3 * params[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            params[i] = params[i] - 0.02 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    layers = (params[0], params[1], params[2], float(params[3]))
    temperature = 1.0
    if aside.any():
        _, logit = _forward(x[aside], layers)
        temperature = min(np.geomspace(0.5, 8, 41), key=lambda t: _loss(logit / t, good[aside]))
    return QualityModel(contexts, center, spread, layers, float(temperature))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Learns from whole texts of labelled documents outside of fold 0.

    ``labels`` has the id and ``quality`` (1 is good). At most ``max_rows``
    labelled rows are used, those with the lowest hash of their id; this
    bounds the sample, whatever the number of labels. Word vectors need no
    labels and come from all texts. Rows with a NULL id or label teach nothing."""
    chosen = (
        labels.select(F.col(f"`{doc_id}`").alias("id"), F.col("quality").cast("double").alias("good"))
        .where((fold(F.col("id")) != 0) & F.col("good").isNotNull())
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(max_rows)
    )
    sample = (
        docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("text", "good")
    )

    contexts = gather_contexts(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(contexts)

    @F.pandas_udf("array<double>")
    def pooled(texts: pd.Series) -> pd.Series:
        index = index_vectors()
        return pd.Series([pool(word_buckets(x), index, shared.value) for x in texts])

    rows = sample.select(pooled("text").alias("x"), "good").toPandas()
    features = np.stack(rows["x"]) if len(rows) else np.zeros((0, 2 * SIZE + 1))
    good = (rows["good"].to_numpy(float) > 0.5).astype(float)
    order = np.lexsort([good, *features.T])  # rows arrive in no fixed order; reruns give the same model
    return train_network(features[order], good[order], contexts)


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The score of each row of ``docs`` (0 to 1, higher is better), from its
    whole text alone. NULL, empty and blank texts are texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, model = index_vectors(), shared.value
        for texts in batches:
            features = [pool(word_buckets(x), index, model.contexts) for x in texts]
            yield pd.Series(model.score(np.stack(features)) if features else [], dtype="float64")

    return score(docs[f"`{text}`"].cast("binary"))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The id, ``held_out`` (whether the id is in fold 0, from which nothing is
    learned), ``score`` and ``predicted`` (1 from ``threshold`` on, else 0), one
    row per row of ``docs``. Other columns are ignored."""
    key = docs[f"`{doc_id}`"]
    return docs.select(
        key.alias(doc_id), (fold(key) == 0).alias("held_out"), quality_score(docs, model, text).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
