"""Ranked lexical search of a set of queries over all documents.

The Best Position Algorithm reads, for each term of a query, the documents
from the highest impact down. Every document met is looked up in the other
terms' lists at once, and the positions of these lookups count as seen too.
No document that is still unseen can score more than the impacts at the ends
of the seen beginnings together; once the k-th best score is above that, the
search stops. Documents are searched in blocks, each in one task, and the best
of all blocks are ranked again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.sources.scratch import materialize

MOST_TERMS = 2_000_000  # terms of the queries that are searched together
FIRST_DEPTH = 32  # positions read of each list before the first test for the end

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Statistics:
    """What scores take from all documents: how many have a term, how many
    terms these have together, and how many hold each term of the queries."""

    documents: int
    length: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        ratio = ((2 * self.documents + 2) / (2 * int(n) + 1) for n in self.holders)
        return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)

    def impacts(self, weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What terms that occur ``counts`` times in documents of ``lengths``
        terms add to these documents' scores; longer documents get less."""
        dampening = 100 - 50 + 50 * lengths * self.documents // self.length
        return weights * (1_000_000_000 * counts // (1000 * counts + 20 * dampening))


class ImpactLists:
    """For each term the documents of a block that hold it, by falling impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int):
        order = np.lexsort((-impact, term))
        self.term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.documents = documents
        keys = self.term.astype(np.int64) * documents + self.doc
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.seen = np.zeros(len(keys), bool)
        self.scores = np.full(documents, -1, np.int64)

    def look_up(self, query: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``docs`` in the lists of ``query``, and which of ``docs`` each belongs to."""
        wanted = (query[:, None] * self.documents + docs).ravel()
        at = np.searchsorted(self.keys, wanted)
        found = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
        return self.by_key[at[found]], found % len(docs)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``k`` highest scores above 0, and all that tie
        with the last of them, with their scores."""
        starts, ends = np.searchsorted(self.term, query), np.searchsorted(self.term, query, side="right")
        query, starts, ends = (x[starts < ends] for x in (query, starts, ends))
        best_positions, touched, met = starts.copy(), [], []
        read, depth = 0, FIRST_DEPTH
        while (starts + read < ends).any():
            rows = np.concatenate([np.arange(min(a + read, b), min(a + depth, b)) for a, b in zip(starts, ends)])
            read, depth = depth, 2 * depth
            docs = np.unique(self.doc[rows])
            docs = docs[self.scores[docs] < 0]
            if docs.size:
                positions, owner = self.look_up(query, docs)
                self.seen[positions] = True
                touched.append(positions)
                scores = np.zeros(len(docs), np.int64)
                np.add.at(scores, owner, self.impact[positions])
                self.scores[docs] = scores
                met.append(docs)
            limit = 0
            for i, (at, end) in enumerate(zip(best_positions, ends)):
                unseen = np.flatnonzero(~self.seen[at:end])[:1]
                best_positions[i] = at + unseen[0] if unseen.size else end
                if unseen.size:
                    limit += self.impact[max(best_positions[i] - 1, starts[i])]
            found = self.scores[np.concatenate(met)]
            if len(found) >= k and np.partition(found, -k)[-k] > limit:
                break
        docs = np.concatenate(met) if met else np.zeros(0, np.int64)
        scores = self.scores[docs]
        self.scores[docs] = -1
        for positions in touched:
            self.seen[positions] = False
        least = max(1, np.partition(scores, -k)[-k] if len(scores) > k else 1)
        return docs[scores >= least], scores[scores >= least]


def _postings(docs: DataFrame, doc_id: str, text: str, vocabulary: list[str]) -> DataFrame:
    """Per document its length in terms, and the ``vocabulary`` terms in it with their counts."""
    numbers = docs.sparkSession.sparkContext.broadcast({x.encode(): i for i, x in enumerate(vocabulary)})

    @F.pandas_udf("length long, terms array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows, known = [], numbers.value
        for text in texts:
            found = terms(text)
            held = [(known[x], n) for x, n in Counter(found).items() if x in known]
            rows.append((len(found), [x for x, _ in held], [n for _, n in held]))
        return pd.DataFrame(rows, columns=["length", "terms", "counts"])

    counted = docs.select(F.col(f"`{doc_id}`").alias("doc"), count(F.col(f"`{text}`").cast("string")).alias("held"))
    return counted.select("doc", "held.*")


def _statistics(postings: DataFrame, vocabulary: list[str]) -> Statistics:
    totals = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    return Statistics(totals[0], totals[1] or 0, holders)


def _search(postings: DataFrame, statistics: Statistics, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """The best documents of every block of ``postings`` for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((statistics, statistics.weights(), queries))
    id_type = postings.schema["doc"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        statistics, weights, queries = shared.value
        for batch in batches:
            held = batch.column("terms")
            term = np.asarray(held.flatten())
            if not term.size:
                continue
            doc = np.repeat(np.arange(len(batch)), np.diff(np.asarray(held.offsets)))
            counts = np.asarray(batch.column("counts").flatten()).astype(np.int64)
            lengths = np.asarray(batch.column("length"))[doc]
            lists = ImpactLists(term, doc, statistics.impacts(weights[term], counts, lengths), len(batch))
            for number, query in queries:
                docs, scores = lists.best(query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(docs), number)), batch.column("doc").take(pa.array(docs)), pa.array(scores)],
                    ["item", "doc", "score"],
                )

    return postings.mapInArrow(search, f"item long, doc {id_type}, score long")


def _blocks(items: DataFrame) -> Iterator[list]:
    """The queries in runs of at most ``MOST_TERMS`` terms."""
    block, size = [], 0
    for row in items.select("item", "terms").toLocalIterator():
        if block and size + len(row["terms"]) > MOST_TERMS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["terms"])
    if block:
        yield block


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best.

    A document's score sums, over the item's different terms, a weight that
    falls with the number of documents holding the term, times a share that
    grows with the term's count in the document and falls with the document's
    length. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``,
    whole and above 0; equal scores rank by id, a NULL id last.

    Rows of ``items`` that share an id are one item with the terms of all of
    them. NULL and empty texts have no terms, and items without terms no rows. Repeated
    documents rank one by one. Other columns are ignored.
    """

    @F.pandas_udf("array<string>")
    def different_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([[x.decode() for x in {*terms(text)}] for text in texts])

    spoken = items.select(
        F.col(f"`{item_id}`").alias("id"), F.explode(different_terms(F.col(f"`{item_text}`").cast("string"))).alias("term")
    )
    queries = materialize(
        spoken.distinct().groupBy("id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .withColumn("item", F.monotonically_increasing_id()),
        "search-items",
    )
    found = []
    for block in _blocks(queries):
        vocabulary = sorted({term for row in block for term in row["terms"]})
        numbers = {term: i for i, term in enumerate(vocabulary)}
        postings = materialize(_postings(docs, doc_id, text, vocabulary), "postings")
        asked = [(row["item"], np.array([numbers[x] for x in row["terms"]], np.int64)) for row in block]
        found.append(_search(postings, _statistics(postings, vocabulary), asked, k))
    if not found:
        return queries.select(
            F.col("id").alias(item_id), F.lit(0).alias("rank"), F.lit(None).cast(docs.schema[doc_id].dataType).alias(doc_id),
            F.lit(0).cast("long").alias("score"),
        )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(queries.select("item", "id"), "item").select(
        F.col("id").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"
    )
