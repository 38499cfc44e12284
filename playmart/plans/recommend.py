"""Songs that listeners may like, learned from what is played together.

Two songs belong together if many listeners play them within a few plays of
each other. Each listener counts once for a pair of songs, so a very active
one has no more say than others, and pairs come from neighbouring plays, so
their number grows with the plays and not with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.aggregates import sort_with_position
from playmart.operators.sequences import sorted_ranges
from playmart.sources.scratch import materialize

REACH = 3  # plays apart at which two songs still count as played together
COMPANIONS = 20  # kept per song, the closest ones


def song_companions(plays: DataFrame, listeners: DataFrame, reach: int = REACH, keep: int = COMPANIONS) -> DataFrame:
    """For each song the ``keep`` songs closest to it: ``song_key``,
    ``other`` and ``closeness``, the share of the song's listeners who played
    both together.

    ``plays`` has user_id, start_time and song_key; ``listeners`` the number of
    ``listeners`` per song_key. Plays are read in sorted ranges; the few pairs
    across two ranges are left out."""
    ranges = sorted_ranges(plays, "user_id", ["start_time", "song_key"])
    within = Window.partitionBy("_range", "user_id").orderBy("start_time", "song_key")
    ahead = F.array(*[F.lead("song_key", i).over(within) for i in range(1, reach + 1)])
    near = ranges.withColumn("_ahead", ahead).select("user_id", "song_key", F.explode("_ahead").alias("other"))
    near = near.where(F.col("song_key") != F.col("other"))
    # one row per listener and pair, whichever came first
    pair = [F.least("song_key", "other").alias("a"), F.greatest("song_key", "other").alias("b")]
    together = near.select("user_id", *pair).distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        sizes = listeners.select(F.col("song_key").alias(side), F.col("listeners").alias(f"{side}_listeners"))
        together = together.join(sizes, side)
    ways = [
        F.struct(F.col(x).alias("song_key"), F.col(y).alias("other"), (F.col("n") / F.col(f"{x}_listeners")).alias("closeness"))
        for x, y in ("ab", "ba")
    ]
    order = Window.partitionBy("song_key").orderBy(F.desc("closeness"), "other")
    return (
        together.select(F.explode(F.array(*ways)).alias("pair"))
        .select("pair.*")
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= keep)
        .drop("_place")
    )


def recommend_songs(plays: DataFrame, k: int = 10) -> DataFrame:
    """``k`` songs for each listener that they haven't played: user_id, rank,
    song, artist, score.

    A song's score adds up how close it is to each song that the listener
    has played. Listeners with too few such songs also get the most-heard
    ones that are new to them, with score 0; there are fewer than ``k`` only
    if no other song exists. ``plays`` has user_id, start_time, song and artist, none NULL."""
    # songs are told apart by a 64-bit hash of both names
    named = plays.select("user_id", "start_time", "song", "artist", F.xxhash64("song", "artist").alias("song_key"))
    heard = materialize(named.groupBy("user_id", "song_key").agg(F.min(F.struct("song", "artist")).alias("name")), "heard-songs")
    counted = heard.groupBy("song_key").agg(F.count(F.lit(1)).alias("listeners"), F.min("name").alias("name"))
    songs = materialize(
        sort_with_position(counted, [F.desc("listeners"), F.col("song_key")], "popularity"), "songs-by-popularity"
    )
    heard = heard.select("user_id", "song_key")
    companions = song_companions(named, songs)

    scored = (
        heard.join(companions, "song_key")
        .groupBy("user_id", F.col("other").alias("song_key"))
        .agg(F.sum("closeness").alias("score"))
        .join(heard, ["user_id", "song_key"], "left_anti")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "song_key")
    best = materialize(scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "close-songs")

    # among the n + k most-heard songs, k are new to a listener who has played n
    found = best.groupBy("user_id").agg(F.count(F.lit(1)).alias("found"))
    short = heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("played")).join(found, "user_id", "left")
    short = short.select("user_id", "played", F.coalesce("found", F.lit(0)).alias("found")).where(F.col("found") < k)
    taken = heard.unionByName(best.select("user_id", "song_key"))
    others = (
        short.select("user_id", "found", F.explode(F.sequence(F.lit(1), F.col("played") + k)).alias("popularity"))
        .join(songs.select("popularity", "song_key"), "popularity")
        .join(taken, ["user_id", "song_key"], "left_anti")
    )
    place = F.col("found") + F.row_number().over(Window.partitionBy("user_id").orderBy("popularity"))
    filled = others.withColumn("rank", place).where(F.col("rank") <= k)
    rows = best.select("user_id", "rank", "song_key", "score").unionByName(
        filled.select("user_id", F.col("rank").cast("int").alias("rank"), "song_key", F.lit(0.0).alias("score"))
    )
    return rows.join(songs.select("song_key", "name"), "song_key").select("user_id", "rank", "name.song", "name.artist", "score")
