"""Whitening, chunk fingerprints and ranked search against plain versions, on
small made-up rows that include NULLs, empty and long texts and repeated rows."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import chunks, search, whitening

WORDS = "the of Été river stone walks under green light over 42 ñu near house and a-b x".split()


def prose(random: np.random.Generator, n: int) -> str:
    return " ".join(random.choice(WORDS, n, p=np.arange(1, 18) / 153))


# ------------------------------------------------------------------ whitening


@pytest.mark.parametrize("size, rank", [(5, 5), (40, 40), (200, 200), (30, 3)])
def test_eigenpairs_match_a_dense_solver(size, rank):
    random = np.random.default_rng(size)
    rows = random.normal(size=(400, rank)) @ random.normal(size=(rank, size))
    matrix = rows.T @ rows
    values, vectors = whitening.largest_eigenpairs(lambda x: matrix @ x, size, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, expected, rtol=0, atol=1e-12 * expected[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_near_ties_and_repeated_eigenvalues_are_found():
    random = np.random.default_rng(3)
    turn = np.linalg.qr(random.normal(size=(150, 150)))[0]
    spectrum = np.concatenate([[9, 9, 9, 8.999, 8.998], np.linspace(8.9, 1, 145)])
    matrix = (turn * spectrum) @ turn.T
    values, _ = whitening.largest_eigenpairs(lambda x: matrix @ x, 150, 6)
    assert np.allclose(values, spectrum[:6], atol=1e-12)


def test_whitening_leaves_unusable_vectors_null(spark):
    random = np.random.default_rng(4)
    good = (random.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0] + 1000).round(2)
    bad = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5, [1.0, 2.0]]
    rows = [(i, x.tolist(), "clash") for i, x in enumerate(good)] + [(None, x, None) for x in bad]
    vectors = spark.createDataFrame([*rows, rows[0]], "id long, vector array<double>, count string").repartition(3)
    model = whitening.fit_whitening(vectors, components=8)
    plain = np.vstack([good, good[:1]])
    values, axes = np.linalg.eigh(np.cov(plain.T, bias=True))
    assert model.count == 301 and len(model.variances) == 5, "a number that never varies gives no component"
    got = whitening.whiten(vectors, model)
    whitened = {r.id: r.whitened for r in got.where("id is not null").collect()}
    expected = (plain - plain.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs([whitened[i] for i in range(300)]), np.abs(expected[:300]), atol=1e-9)
    assert [r.whitened for r in got.where("id is null").collect()] == [None] * len(bad)
    assert whitening.identity_error(got) < 1e-10


def test_whitening_adds_up_matrices_without_a_shuffle(spark):
    blocks = spark.range(40).repartition(20).selectExpr("cast(id as double) as x").mapInArrow(
        lambda batches: whitening._pack(pa.RecordBatch.from_arrays([pa.array([[x] for x in b.column(0).to_pylist()])], ["x"]) for b in batches),
        "matrix binary",
    ).localCheckpoint()
    context = spark.sparkContext
    context.setJobGroup("whitening-sum", "")
    try:
        assert whitening._sum(blocks, 1, lambda rows: rows.sum(axis=0)) == [780]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("whitening-sum")]
    assert [len(job.stageIds) for job in jobs] == [1]


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    none = spark.createDataFrame([(None,)], "vector array<float>")
    assert whitening.fit_whitening(none) is None and whitening.fit_whitening(none.limit(0)) is None
    assert whitening.whiten(none, None).first().whitened is None
    equal = spark.createDataFrame([([1.0, 2.0],)] * 3, "vector array<float>")
    model = whitening.fit_whitening(equal)
    assert [r.whitened for r in whitening.whiten(equal, model).collect()] == [[]] * 3
    assert whitening.identity_error(whitening.whiten(equal, model)) == 0


# --------------------------------------------------------- chunk fingerprints


def test_gear_hashes_match_the_rolling_definition():
    data = np.random.default_rng(1).integers(0, 256, 300, dtype=np.uint8)
    rolled, expected = 0, []
    for byte in data.tolist():
        rolled = (2 * rolled + int(chunks._GEAR[byte])) % 2**32
        expected.append(rolled)
    assert chunks.gear_hashes(data).tolist() == expected


def test_chunks_are_cut_by_the_stated_conditions():
    data = prose(np.random.default_rng(2), 5000).encode() + b"x" * 3000
    hashes = chunks.gear_hashes(np.frombuffer(data, np.uint8)).tolist()
    ends, start = [], 0
    for at in range(1, len(data) + 1):
        bits = chunks.BITS_BEFORE if at - start < chunks.NORMAL else chunks.BITS_AFTER
        cut = at - start >= chunks.LEAST and hashes[at - 1] >> (32 - bits) == 0
        if cut or at - start == chunks.MOST or at == len(data):
            ends.append(at)
            start = at
    assert chunks.chunk_ends(data) == ends


def test_fingerprints_measure_what_texts_share(spark):
    random = np.random.default_rng(6)
    one, other = (" ".join(map(str, random.integers(0, 10**6, 3000))) for _ in range(2))
    pairs = [
        (one, one, 1, 1), (one, "new start " + one, 0.98, 1), (one, one[:9000] + one[9020:], 0.98, 1),
        (one[:5000], other + one, 0.96, 1), (one + other, one, 0.48, 0.52), (one, other, 0, 0),
        ("", "", 1, 1), (None, "", 1, 1), ("", one, 0, 0), (one, None, 0, 0), ("é", "é", 1, 1), ("a", "b", 0, 0),
        ("x" * 2_000_000, "x" * 1_000_000, 0.1, 1),
    ]
    rows = [(a, b, float(low), float(high)) for a, b, low, high in pairs]
    docs = spark.createDataFrame(rows, "a string, b string, low double, high double")
    shares = chunks.contained_share(chunks.chunk_fingerprint(F.col("a")), chunks.chunk_fingerprint(F.col("b")))
    for row in docs.select("low", "high", shares.alias("share")).collect():
        assert row.low <= row.share <= row.high
    assert docs.limit(0).select(shares).count() == 0


# -------------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """Scores of all documents for each item, in whole numbers."""
    held = [(i, Counter(plain_terms(x))) for i, x in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holders = Counter(term for _, c in held for term in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, query in asked.items():
        scored = []
        for doc, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in query if counts[t]
            )
            if score:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, i + 1, None if none else doc, -score) for i, (score, none, doc) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_ranking_matches_scores_of_all_documents(spark, monkeypatch, k):
    monkeypatch.setattr(search, "FIRST_DEPTH", 2)
    monkeypatch.setattr(search, "MOST_TERMS", 12)
    random = np.random.default_rng(9)
    docs = [(i, prose(random, int(random.integers(1, 60)))) for i in range(200)]
    docs += [(i + 300, docs[i][1]) for i in range(40)] + [docs[5], (None, docs[7][1]), (None, None)]
    docs += [(500, None), (501, ""), (502, "-- \n"), (503, prose(random, 30_000)), (504, "ÉTÉ été" * 9)]
    items = [(i, prose(random, 2 + 3 * i)) for i in range(6)] + [(6, None), (7, "!"), (8, "unheard"), (0, "river"), (1, "x"), (1, "x"), (None, "stone")]
    table = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, item string").repartition(4)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    got = [tuple(r) for r in search.rank_documents(table, asked, k).collect()]
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=order) == sorted(plain_ranking(docs, items, k), key=order)


def test_search_of_and_for_nothing(spark):
    docs = spark.createDataFrame([("a", "river")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "river")], "item_id string, text string")
    assert search.rank_documents(docs.limit(0), items).collect() == []
    empty = search.rank_documents(docs, items.limit(0))
    assert empty.collect() == [] and empty.dtypes == search.rank_documents(docs, items).dtypes
