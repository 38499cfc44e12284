"""Catalog matching and star joins.

A logged play names its song by title, artist name and duration. It is
resolved to ``(song_id, artist_id)`` by an exact equality join on all three
against a catalog of songs joined to their artists: case, spaces and every
decimal matter, and a NULL never matches. When several catalog rows match,
the lowest ``song_id``, then ``artist_id``, in binary order wins.

The catalog is first reduced to one row per ``(title, name, duration)``, so the
play side joins many-to-one and never fans out. Neither side is broadcast by
hint: both grow with the data, and adaptive execution switches to a broadcast
at run time only when the measured side is below the broadcast threshold.
Adaptive skew handling splits the partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_KEYS = ("title", "name", "duration")
PROBE_KEYS = ("song", "artist", "length")


def join_song_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each song with its artist's name: ``songs INNER JOIN artists ON artist_id``.
    Columns song_id, title, artist_id, year, duration, name."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").join(
        artists.select("artist_id", "name"), on="artist_id", how="inner"
    ).select("song_id", "title", "artist_id", "year", "duration", "name")


def best_match(catalog: DataFrame) -> DataFrame:
    """One ``(song_id, artist_id)`` per ``(title, name, duration)``: the lowest
    song_id, then artist_id. Rows with a NULL in the triple can never match
    and are dropped."""
    pick = F.min(F.struct("song_id", "artist_id")).alias("_best")
    return (
        catalog.where(
            F.col("title").isNotNull() & F.col("name").isNotNull() & F.col("duration").isNotNull()
        )
        .groupBy(*MATCH_KEYS)
        .agg(pick)
        .select(*MATCH_KEYS, F.col("_best.song_id").alias("song_id"), F.col("_best.artist_id").alias("artist_id"))
    )


def _on(left: DataFrame, right: DataFrame):
    return [left[p] == right[m] for p, m in zip(PROBE_KEYS, MATCH_KEYS)]


def _left_join_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join on the triple. Events without a whole triple, such as page
    views, can match nothing; they stay out of the join, where they would all
    meet in one task."""
    named = events["song"].isNotNull() & events["artist"].isNotNull() & events["length"].isNotNull()
    plays, others = events.where(named), events.where(~named)
    joined = plays.join(songs, on=_on(plays, songs), how="left").select(
        *[plays[c] for c in plays.columns], songs["song_id"], songs["artist_id"]
    )
    ids = [F.lit(None).cast(songs.schema[c].dataType).alias(c) for c in ("song_id", "artist_id")]
    return joined.unionAll(others.select("*", *ids))


def resolve_song_ids(events: DataFrame, matches: DataFrame) -> DataFrame:
    """``events`` plus ``song_id`` and ``artist_id`` from :func:`best_match`
    output, NULL where nothing matches. Row count is unchanged."""
    return _left_join_songs(events, matches.select(*MATCH_KEYS, "song_id", "artist_id"))


def lookup_song(probes: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct ``(song, artist, length)``, one ``(song_id, artist_id)``
    from the catalog, or two NULLs."""
    distinct_probes = probes.select(*PROBE_KEYS).distinct()
    return resolve_song_ids(distinct_probes, best_match(catalog))


def join_events_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join of events to catalog rows on the triple, without reducing the
    catalog: an event matching two rows appears twice, and an event without a
    match appears once with NULL ids. ``songs`` has title, name, duration,
    song_id and artist_id."""
    return _left_join_songs(
        events.select("start_time", "user_id", "song", "artist", "length"),
        songs.select(*MATCH_KEYS, "song_id", "artist_id"),
    )


def join_plays_time(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows with their calendar row: ``songplays INNER JOIN time ON
    start_time``. Both sides keep the columns they are given, so a report
    passes only what it needs and the scans read only those columns."""
    return songplays.join(time, on="start_time", how="inner")


def new_times(events: DataFrame, time: DataFrame) -> DataFrame:
    """Distinct non-NULL event times absent from the calendar.

    ``left_anti`` would keep a NULL probe where ``NOT IN`` drops it, so NULL
    times are removed first."""
    return (
        events.where(F.col("start_time").isNotNull())
        .select("start_time")
        .distinct()
        .join(time.select("start_time"), on="start_time", how="left_anti")
    )
