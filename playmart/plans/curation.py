"""Catalog curation: plays whose song the catalog holds under slightly other
names, and stored plays whose song reached the catalog only after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import MATCH_KEYS, PROBE_KEYS, best_match, join_song_catalog
from playmart.plans.star import resolve_bounded, songplay_rows
from playmart.plans.warehouse import Warehouse
from playmart.sources.scratch import materialize, scratch_scope

MOST_SECONDS = 0.01  # apart that two durations of one recording may be


def read_as_utf8(text: Column) -> Column:
    """``text`` read correctly if it is UTF-8 that was misread as Latin-1, else
    as it is. Such a text has only characters up to U+00FF, whose codes put
    together as bytes are valid UTF-8."""
    latin = F.when(text.rlike(r"\A[\x{00}-\x{FF}]*\z"), text)
    return F.coalesce(F.try_validate_utf8(F.encode(latin, "ISO-8859-1").cast("string")), text)


def loose_text(text: Column) -> Column:
    """Lower case, without spaces at either end."""
    return F.lower(F.trim(text))


def suggest_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each played ``(song, artist, length)`` that equals no catalog song,
    the song that was probably meant: song, artist, length, plays, song_id,
    artist_id.

    A song qualifies if title and artist name are equal but for letter case,
    outer spaces and misread UTF-8, and its duration differs by at most
    ``MOST_SECONDS``. The nearest duration wins, then the lowest song_id.
    ``plays`` has file_path and line_no (copies count once), song, artist and
    length; ``catalog`` song_id, title, artist_id, duration and name.

    Plays are counted per triple before any join. Durations meet in buckets
    twice as wide as the tolerance: a song lies in its own and both next ones."""
    keys = list(PROBE_KEYS)
    counts = plays.dropna(subset=keys).groupBy(*keys).agg(F.countDistinct("file_path", "line_no").alias("plays"))
    songs = catalog.dropna(subset=["title", "name", "duration"])
    exact = songs.select(F.col("title").alias("song"), F.col("name").alias("artist"), F.col("duration").alias("length"))
    missed = counts.join(exact.distinct(), keys, "left_anti").where(F.abs("length") < 1e9)
    width = 2 * MOST_SECONDS
    probes = missed.select(
        "*",
        loose_text(read_as_utf8(F.col("song"))).alias("_title"),
        loose_text(read_as_utf8(F.col("artist"))).alias("_name"),
        F.floor(F.col("length") / width).alias("_bucket"),
    )
    near = F.array(*[F.floor(F.col("duration") / width) + i for i in (-1, 0, 1)])
    candidates = songs.where(F.abs("duration") < 1e9).select(
        "song_id", "artist_id", "duration",
        loose_text(F.col("title")).alias("_title"), loose_text(F.col("name")).alias("_name"), F.explode(near).alias("_bucket"),
    )
    apart = F.round(F.abs(F.col("length") - F.col("duration")), 5)
    return (
        probes.join(candidates, ["_title", "_name", "_bucket"])
        .withColumn("_apart", apart)
        .where(F.col("_apart") <= MOST_SECONDS)
        .groupBy(*keys, "plays")
        .agg(F.min(F.struct("_apart", "song_id", "artist_id")).alias("_best"))
        .select(*keys, "plays", "_best.song_id", "_best.artist_id")
    )


def recordings_by_name(catalog: DataFrame) -> DataFrame:
    """One song per ``(title, name)`` that names a single recording: all its
    catalog songs have the same duration, and none lacks one. The lowest song_id stands for it."""
    return (
        catalog.where(F.col("title").isNotNull() & F.col("name").isNotNull())
        .groupBy("title", "name")
        .agg(
            F.min(F.struct("song_id", "artist_id")).alias("_best"),
            F.min("duration").alias("_shortest"),
            F.max("duration").alias("_longest"),
            F.count_if(F.col("duration").isNull()).alias("_unknown"),
        )
        .where((F.col("_shortest") == F.col("_longest")) & (F.col("_unknown") == 0))
        .select("title", "name", "_best.song_id", "_best.artist_id")
    )


def _repair_songplays(wh: Warehouse, repairs: DataFrame) -> None:
    """Give facts the ids in ``repairs`` (start_time, user_id, new_song_id,
    new_artist_id). Only the dates that hold such facts are written again."""
    # one value per day with a repaired fact
    days = [r[0] for r in repairs.select(F.to_date("start_time")).distinct().collect()]
    if days:
        plays = wh.read_dates("songplays", days).join(repairs, ["start_time", "user_id"], "left")
        mended = F.col("new_song_id").isNotNull()
        for column in ("song_id", "artist_id"):
            plays = plays.withColumn(column, F.when(mended, F.col(f"new_{column}")).otherwise(F.col(column)))
        wh.overwrite_dates("songplays", materialize(songplay_rows(plays), "repaired-dates"))


def backfill_songplays(wh: Warehouse) -> int:
    """Resolve stored plays without a ``song_id`` whose song the catalog holds
    by now, and return how many there were.

    The fact keeps no length, so only names that stand for a single recording
    are used (:func:`recordings_by_name`). Running it again finds nothing and
    writes nothing."""
    recordings = recordings_by_name(join_song_catalog(wh.read("songs"), wh.read("artists")))
    open_plays = wh.read("songplays").where(F.col("song_id").isNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    with scratch_scope(wh.spark):
        found = resolve_bounded(open_plays.select("start_time", "user_id", "song", "artist"), recordings)
        ids = [F.col(c).alias(f"new_{c}") for c in ("song_id", "artist_id")]
        repairs = materialize(found.where(F.col("song_id").isNotNull()).select("start_time", "user_id", *ids), "repaired-plays")
        _repair_songplays(wh, repairs)
        return repairs.count()


def merge_duplicate_songs(wh: Warehouse) -> DataFrame:
    """Merge catalog songs that are one recording (equal title, artist name and
    duration) into the one with the lowest song_id, and move their plays to it.

    Returns one row per removed song: song_id, kept_song_id and plays, the
    facts moved. Plays move before the songs go, so a merge that stops part way
    is completed by the next one, and a second merge removes nothing."""
    catalog = join_song_catalog(wh.read("songs"), wh.read("artists")).where(~F.isnan("duration"))
    kept = best_match(catalog).withColumnsRenamed({"song_id": "new_song_id", "artist_id": "new_artist_id"})
    doubles = catalog.join(kept, list(MATCH_KEYS)).where(F.col("song_id") != F.col("new_song_id"))
    removed = materialize(doubles.select("song_id", "new_song_id", "new_artist_id"), "removed-songs")
    moved = materialize(wh.read("songplays").select("start_time", "user_id", "song_id").join(removed, "song_id"), "moved-plays")
    if not removed.isEmpty():
        with scratch_scope(wh.spark):
            _repair_songplays(wh, moved.drop("song_id"))
            wh.replace("songs", wh.read("songs").join(removed, "song_id", "left_anti"))
    plays = moved.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    return removed.join(plays, "song_id", "left").select(
        "song_id", F.col("new_song_id").alias("kept_song_id"), F.coalesce("plays", F.lit(0)).alias("plays")
    )
