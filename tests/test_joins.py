"""Catalog matching: the bounded-broadcast path and the shuffle path agree,
and several matches resolve to the lowest ids."""

import contextlib
import io

from pyspark.sql import functions as F

from playmart.operators.joins import best_match, resolve_song_ids
from playmart.plans.star import is_popular, probe_bytes, resolve_bounded

CATALOG = "title string, name string, duration double, song_id string, artist_id string"
EVENTS = "k int, song string, artist string, length double"

# Made-up titles and ids for the test; one song takes most of the plays.
SONGS = [
    ("Hit", "Band", 200.0, "SO9", "AR1"),
    ("Hit", "Band", 200.0, "SO3", "AR2"),
    ("Hit", "Band", 200.0, "SO3", "AR1"),
    ("Rare", "Solo", 100.5, "SO5", "AR5"),
    (None, "Solo", 100.5, "SO0", "AR0"),
]


def events(spark):
    rows = [(i, "Hit", "Band", 200.0) for i in range(300)]
    rows += [(1000, "Rare", "Solo", 100.5), (1001, "rare", "Solo", 100.5), (1002, None, "Solo", 100.5)]
    rows += [(1003, "Rare", "Solo", 100.50001), (1004, "Rare", None, None)]
    return spark.createDataFrame(rows, EVENTS).repartition(4)


def test_broadcast_and_shuffle_paths_agree(spark):
    matches = best_match(spark.createDataFrame(SONGS, CATALOG))
    ev = events(spark)
    lazy = {r["k"]: (r["song_id"], r["artist_id"]) for r in resolve_song_ids(ev, matches).collect()}
    small = resolve_bounded(ev, matches)
    large = resolve_bounded(ev, matches, limit=0)
    counted = resolve_bounded(ev, matches, limit=probe_bytes(ev))
    assert {r["k"]: (r["song_id"], r["artist_id"]) for r in counted.collect()} == lazy
    assert {r["k"]: (r["song_id"], r["artist_id"]) for r in small.collect()} == lazy
    assert {r["k"]: (r["song_id"], r["artist_id"]) for r in large.collect()} == lazy
    assert lazy[0] == ("SO3", "AR1") and lazy[1000] == ("SO5", "AR5")
    assert lazy[1001] == lazy[1002] == lazy[1003] == lazy[1004] == (None, None)
    assert small.count() == large.count() == ev.count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        small.explain()
    assert "BroadcastHashJoin" in out.getvalue()
    with contextlib.redirect_stdout(out):
        large.explain()
    # the hit is kept out of the shuffle of the other plays
    assert "LeftAnti, BuildRight" in out.getvalue()
    assert small.where(F.col("k") < 300).select("song_id").distinct().count() == 1


def test_few_hits_spare_the_plays_a_shuffle(spark):
    matches = best_match(spark.createDataFrame(SONGS, CATALOG))
    # made-up plays of many songs that the catalog doesn't hold
    misses = [(2000 + i, f"Unknown {i}", "Nobody", 1.0) for i in range(50)]
    plays = events(spark).union(spark.createDataFrame(misses, EVENTS))
    resolved = resolve_bounded(plays, matches, limit=400)
    plan = resolved._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" not in plan
    expected = {r["k"]: r["song_id"] for r in resolve_song_ids(plays, matches).collect()}
    assert {r["k"]: r["song_id"] for r in resolved.collect()} == expected


def test_the_most_played_songs_that_fit_are_popular(spark):
    # made-up songs of 113 bytes each, none of which has a large share of the plays
    rows = [(f"Song {i:04}", "Band", 1.0, 5000 - i) for i in range(2000)]
    probes = spark.createDataFrame(rows, "_probe_song string, _probe_artist string, _probe_length double, _plays long")
    popular = probes.where(is_popular(probes, 10 * 113 + 50))
    assert sorted(r["_plays"] for r in popular.collect()) == list(range(4991, 5001))
    assert probes.where(is_popular(probes, 0)).isEmpty()
