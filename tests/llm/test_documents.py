"""Corpus operators against plain versions, on small made-up rows that include
NULLs, empty and blank texts, repeated rows and clashing column names."""

import collections
import hashlib
import math
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash

from playmart.llm import decontamination, likelihood, mixing, sharding, simhash, spans

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu Été ñu 42".split()
SCHEMA = "doc_id long, text string, source string, word string, id long, key string"


def sentence(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1)) % len(WORDS)] for i in range(n)) + f" n{seed}."


TEXTS = [
    None, "", " \t\n ", "one", "ONE", "two words", sentence(1, 40), sentence(1, 40), sentence(1, 40) + " more",
    *(sentence(i, 5 + 11 * i) for i in range(2, 14)), "x" * 5000, "same same same same same same same same same",
    sentence(20, 4000),
]
ROWS = [(i, x, [None, "b", "a", "Z"][i % 4], "clash", i, "clash") for i, x in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and rows without an id beside the others."""
    return spark.createDataFrame([*ROWS, ROWS[6], ROWS[0], (None, *ROWS[7][1:]), (None,) * 6], SCHEMA)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    expected = {i: fingerprint(x) for i, x in enumerate(TEXTS)}
    group = {i: i for i in expected}
    for _ in expected:
        for i in expected:
            for j in expected:
                if (expected[i] ^ expected[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{expected[i]:016x}", group[i]) for i in expected}


def test_near_duplicates_link_chains_and_single_bits(spark):
    first = spark.createDataFrame([(0, 10), (1, 11), (7, 12)], "fp long, first long")
    links = {tuple(r) for r in simhash._links(first, 2).collect()}
    assert links == {(11, 10), (12, 11)}
    with pytest.raises(ValueError):
        simhash.near_duplicates(first, max_distance=3)


def test_near_duplicates_of_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(TEXTS) + 4
    assert all(r.component_id is None for r in rows if r.doc_id is None)


WINDOW = 10


def overlap(texts, items):
    """Hit words and items of each text, by comparing every place with every window."""
    split = lambda x: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").encode().lower())
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(WINDOW, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    for text in texts:
        words, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        yield len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


ITEMS = [
    (1, sentence(5, 14)), (10, sentence(5, 14)), (2, "TWO-words"), (3, None), (4, "?!"), (5, "same same"),
    (6, " ".join(sentence(9, 60).split()[20:45])), (7, "never seen here"),
]


@pytest.mark.parametrize("most", [100_000_000, 1_500, 0])
def test_contamination_matches_every_place(spark, docs, monkeypatch, most):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", most)
    items = spark.createDataFrame([(*x, "clash") for x in ITEMS], "item_id long, text string, word string")
    found = decontamination.find_contamination(docs, items, window=WINDOW).orderBy("doc_id").collect()
    got = [(r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found]
    assert got == [*overlap(TEXTS, ITEMS)]
    assert sum(r.contaminated for r in found) > 4


def test_contamination_of_odd_rows_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(None, "two words"), (2, "two words"), (2, "two words")], "item_id long, text string")
    rows = decontamination.find_contamination(odd, items).collect()
    assert len(rows) == len(TEXTS) + 4
    assert [(r.n_hit, r.n_items) for r in rows if r.contaminated] == [(2, 1)]
    assert not any(r.contaminated for r in decontamination.find_contamination(odd, items.limit(0)).collect())
    assert decontamination.find_contamination(odd.limit(0), items).count() == 0


def shared_out(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def test_source_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "B": 1000, "c": 500, None: 3, "é": 77, "d": 1, "e": 400}
    table = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(shared_out(sizes, (5, 2, 1), 3))


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 90)), "big" if i % 3 else f"s{i % 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and (mix["taken"] == mix["copies"] * mix["size"]).all()
    assert mix["copies"].between(0, 3).all()
    for _, own in mix.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 45
        assert own["copies"].max() - own["copies"].min() <= 1
    again = mixing.mix_sources(docs.repartition(2)).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(mix["doc_id"], mix["copies"]))


def test_longer_documents_are_more_likely_to_come_again(spark, monkeypatch):
    rows = [(i, " ".join(["w"] * (5 if i % 2 else 20)), "ab"[i % 4 > 1]) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, weights=(3, 1)).toPandas()
    part = mix[mix["source"] == "b"]  # takes half of its words, and no document for certain
    chance = part.groupby("size")["copies"].mean()
    # drawn in order of odds(u) / size: plain simulation of the same rule
    random = np.random.default_rng(1).random(200_000)
    sizes = np.tile([5, 20], 100_000)
    order = np.argsort(random / (1 - random) / sizes)
    taken = order[np.cumsum(sizes[order]) <= sizes.sum() / 2]
    expected = [np.mean(np.isin(np.flatnonzero(sizes == n), taken)) for n in (5, 20)]
    assert chance.loc[[5, 20]].to_numpy() == pytest.approx(expected, abs=0.03) and chance[20] > 1.5 * chance[5]
    monkeypatch.setattr(mixing, "MOST_BROADCAST", 0)
    again = mixing.mix_sources(docs, weights=(3, 1)).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(mix["doc_id"], mix["copies"]))


def test_mix_of_odd_rows_and_empty_tables(spark, odd):
    mix = mixing.mix_sources(odd).collect()
    assert len(mix) == len(TEXTS) + 4 and all(r.taken <= 3 * r["size"] for r in mix)
    assert mixing.mix_sources(odd.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [r.taken for r in mixing.mix_sources(blank).collect()] == [0, 0]


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 100)
    rows = [(i // 2, f"é{i % 7}") for i in range(4000)] + [(None, None)] * 3
    placed = sharding.assign_shards(
        spark.createDataFrame(rows, "doc_id long, text string"), sharding.even_tree(4, 2, 2)
    ).toPandas()
    assert len(placed) == len(rows)
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == [*range(len(own))] and 150 < len(own) < 350
    moved = placed[placed["shard"] != placed["grown_shard"]]
    assert {*moved["grown_shard"]} == {16} and 120 < len(moved) < 360
    named = placed.dropna(subset=["doc_id"])
    assert (named.groupby("doc_id")["shard"].nunique() == 1).all()
    assert {(x, y) for x, y in zip(named["size"], named["text_crc32"])} == {(4, zlib.crc32(f"é{i}".encode())) for i in range(7)}


def test_changed_weight_moves_documents_only_into_its_subtree(spark):
    tree = sharding.even_tree(3, 1, 2)
    regions = list(tree.children)
    rack = regions[1].children[0]
    heavy = sharding.Node(rack.name, tuple(sharding.Node(x.name, shard=x.shard, capacity=2.0) for x in rack.children))
    regions[1] = sharding.Node(regions[1].name, (heavy,))
    ids = spark.range(3000)
    both = ids.select(sharding.shard_of(ids.id, tree), sharding.shard_of(ids.id, sharding.Node("", tuple(regions)))).collect()
    moved = [(a, b) for a, b in both if a != b]
    assert moved and all(b in (2, 3) for _, b in moved)


PASSAGE = " ".join(sentence(30 + i, 12) for i in range(5))


def test_repeated_passages_go_from_later_documents(spark):
    own = {i: " ".join(sentence(100 * i + j, 9) for j in range(6)) for i in range(4)}
    rows = [
        (0, own[0]), (1, f"{own[1]} {PASSAGE} end"), (2, f"Start here. {PASSAGE} {own[2]}"), (3, f"{PASSAGE}\n{own[3]} {PASSAGE}"),
        (4, None), (5, ""), (6, "short"), (7, "short"), (None, own[0]), (1, f"{own[1]} {PASSAGE} end"),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, span string")
    got = sorted(((r.doc_id is None, r.doc_id, r.text, r.n_removed) for r in spans.drop_repeated_spans(docs).collect()), key=str)
    text = {x[1]: x[2] for x in got}
    assert text[0] == own[0] and text[1] == rows[1][1] and text[None] == own[0]
    assert text[2].split() == f"Start here. {own[2]}".split()
    assert text[3].split() == own[3].split()
    assert (text[4], text[5], text[6], text[7]) == (None, "", "short", "short")
    assert len(got) == len(rows)


def test_repeats_without_sentence_ends_go(spark):
    random = np.random.default_rng(4)
    prose = lambda n: " ".join(f"w{x}" for x in random.integers(0, 10**6, n))
    clause, brief = prose(2000), prose(16)
    passages = [prose(51) for _ in range(200)]
    rows = [(0, clause), (1, clause), (2, brief), (3, brief), (4, "ha " * 15)]
    rows += [(10 + i, f"{prose(i % 40)} {x} {prose(i % 7)}") for i, x in enumerate(passages * 2)]
    got = {r.doc_id: r for r in spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].text for i in range(5)] == [clause, "", brief, "", "ha " * 15]
    for i, x in enumerate(passages):
        assert got[10 + i].n_removed == 0
        left = {*got[210 + i].text.split()}
        assert len({*x.split()} - left) >= spans.WORDS
        assert {*rows[205 + i][1].split()} - {*x.split()} <= left


@pytest.fixture
def rank_file(tmp_path):
    """A made-up vocabulary of single letters and a few pieces."""
    import base64

    tokens = [*(bytes([i]) for i in range(256)), b"ta", b" al", b"eta", b"pha"]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(x).decode()} {i}\n" for i, x in enumerate(tokens)))
    return str(path)


def test_likelihood_matches_counts_in_one_process(docs, odd, rank_file):
    split = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", (x or "").encode().lower()), None] for i, x in enumerate(TEXTS)}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in split}
    seen = collections.Counter(w for i, words in split.items() if not held[i] for w in words)
    total = sum(seen.values())
    for r in likelihood.score_documents(docs, rank_file=rank_file).collect():
        words = split[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert r.base_score == pytest.approx(base)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(w in seen for w in words)
        assert math.isfinite(r.score) and r.score < 0
    assert likelihood.score_documents(odd, rank_file=rank_file).count() == len(TEXTS) + 4
    assert likelihood.score_documents(docs.limit(0), rank_file=rank_file).count() == 0


def test_lattice_has_the_long_pieces_of_a_vocabulary():
    assert likelihood.lattice_pieces({b" Responsibilities": 0, b"a b": 1})[:2] == [b"responsibilities", b"\0"]


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"aaaaaaaaa", b"babaabbabaab"]
    weights = np.log(np.random.default_rng(3).random((4, len(pieces))))

    def ways(word, at=0):
        if at == len(word):
            return 1.0
        total = 0.0
        for i, piece in enumerate(pieces):
            if word.startswith(piece, at):
                end = at + len(piece) == len(word)
                place = (likelihood.WHOLE if end else likelihood.START) if at == 0 else likelihood.END if end else likelihood.MIDDLE
                total += math.exp(weights[place, i]) * ways(word, at + len(piece))
        return total

    words = [b"a", b"ab", b"abab", b"babaab", b"ba", b"aaaaaaaaaaaa", b"ababaabbabaabb"]
    lattice = likelihood.Lattice(pieces, weights)
    assert np.exp(lattice.score(words)) == pytest.approx([ways(w) for w in words])
    counts = np.zeros((4, len(pieces)))
    lattice.expect(words, counts)
    assert counts[likelihood.WHOLE].sum() + counts[likelihood.END].sum() == pytest.approx(len(words))


def test_memory_for_a_very_long_word_stays_small():
    pieces = [*(bytes([i]) for i in range(256)), b"ab", b"abc"]
    lattice = likelihood.Lattice(pieces, likelihood.starting_weights(len(pieces)))
    word, counts = b"abc" * 30_000, np.zeros((4, len(pieces)))
    tracemalloc.start()
    score = lattice.score([word])[0]
    lattice.expect([word], counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * len(word)
    # each further "abc" costs the same
    steps = np.diff(lattice.score([b"abc" * n for n in (400, 800, 1200)]))
    assert steps[0] == pytest.approx(steps[1]) and score == pytest.approx(steps[0] * 75, rel=1e-3)
    lengths = [len(x) for x in pieces]
    assert (counts @ lengths).sum() == pytest.approx(len(word)), "the pieces of each segmentation make up the word"
