"""Star-table load steps.

Each step takes the current content of its target and a loadable batch
(:mod:`playmart.plans.staging`) and returns the rows to add, or for the user
upsert the whole new table. Nothing here writes to the warehouse
(:func:`resolve_bounded` writes its small probe table to the shared
checkpoint folder); :mod:`playmart.plans.loads` runs the steps in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import calendar_columns
from playmart.operators.filters import valid_user
from playmart.operators.joins import MATCH_KEYS as MATCH_COLUMNS
from playmart.operators.joins import PROBE_KEYS, best_match, join_song_catalog, new_times
from playmart.operators.keyed import first_per_key, insert_if_absent, insert_in_key_order, rows_with_keys_of, upsert_columns
from playmart.sources.scratch import materialize
from playmart.schema import ARRIVAL_ORDER

ORDER = list(ARRIVAL_ORDER)

ARTIST_VALUES = ["name", "location", "latitude", "longitude"]
SONG_VALUES = ["title", "artist_id", "year", "duration"]
USER_VALUES = ["first_name", "last_name", "gender", "level"]
FIRST_EVENT_VALUES = ["level", "session_id", "location", "user_agent", "song", "artist", "length"]


def new_artists(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Artists of the batch absent from the dimension, each from its first
    batch row. ``songs`` is a loadable song batch (staging names)."""
    rows = insert_if_absent(artists, songs, ["artist_id"], ORDER, ARTIST_VALUES)
    return rows.select("artist_id", *ARTIST_VALUES)


def new_songs(songs_table: DataFrame, songs: DataFrame) -> DataFrame:
    """Songs of the batch absent from the dimension, each from its first
    batch row; a song id sent again later keeps its first values."""
    rows = insert_if_absent(songs_table, songs, ["song_id"], ORDER, SONG_VALUES)
    return rows.select("song_id", *SONG_VALUES)


def new_time_rows(time: DataFrame, events: DataFrame, weekday: str = "sunday0") -> DataFrame:
    """One calendar row per distinct event time absent from ``time``."""
    times = new_times(events, time)
    return times.select("start_time", *calendar_columns("start_time", weekday))


def new_users_first(users: DataFrame, events: DataFrame) -> DataFrame:
    """Users absent from the dimension, frozen at their first event of any
    page; user ids NULL and 0 are left out."""
    rows = insert_if_absent(users, events.where(valid_user()), ["user_id"], ORDER, USER_VALUES)
    return rows.select("user_id", *USER_VALUES)


def users_latest_level(users: DataFrame, events: DataFrame) -> DataFrame:
    """The user dimension after an upsert on ``level``: first-seen name and
    gender, last-seen level (even NULL). Carries ``_change``."""
    batch = events.select("user_id", *USER_VALUES, *ORDER)
    return upsert_columns(users, batch, ["user_id"], ORDER, ["level"])


def first_events(events: DataFrame) -> DataFrame:
    """The first event of every ``(start_time, user_id)``."""
    return first_per_key(events, ["start_time", "user_id"], ORDER, FIRST_EVENT_VALUES)


def batch_matches(songs: DataFrame) -> DataFrame:
    """Catalog matches from the batch's own loadable songs (set-based loader)."""
    return best_match(songs.select("title", "name", "duration", "song_id", "artist_id"))


def stored_matches(songs_table: DataFrame, artists_table: DataFrame) -> DataFrame:
    """Catalog matches from every stored song joined to its stored artist."""
    return best_match(join_song_catalog(songs_table, artists_table))


def fresh_first_events(songplays: DataFrame, events: DataFrame) -> DataFrame:
    """The first event of every ``(start_time, user_id)`` of the batch absent
    from ``songplays``. Deduplication runs before the anti join, so the join
    sees one row per key, and both share one shuffle on the key."""
    firsts = first_events(events.where(F.col("start_time").isNotNull() & F.col("user_id").isNotNull()))
    return firsts.join(songplays.select("start_time", "user_id"), ["start_time", "user_id"], "left_anti")


def songplay_rows(resolved: DataFrame) -> DataFrame:
    """Resolved events in the fact's column order."""
    return resolved.select(
        "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent", "song", "artist",
    )


def new_songplays(songplays: DataFrame, events: DataFrame, matches: DataFrame) -> DataFrame:
    """Fact rows for every ``(start_time, user_id)`` of the batch absent from
    ``songplays``: the key's first event, with its song resolved. Stored rows
    are never back-filled. The rows come in ranges of time, as the fact table
    is stored."""
    keyed = events.dropna(subset=["start_time", "user_id"]).select("start_time", "user_id", *FIRST_EVENT_VALUES, *ORDER)
    values = [c for c in FIRST_EVENT_VALUES if c != "length"] + ["song_id", "artist_id"]
    return songplay_rows(
        insert_in_key_order(songplays, resolve_bounded(keyed, matches), ["start_time", "user_id"], ORDER, values)
    )


def few_new_songplays(songplays: DataFrame, events: DataFrame, matches: DataFrame) -> DataFrame:
    """The rows of :func:`new_songplays` for a batch small enough to broadcast,
    in no order."""
    key = ["start_time", "user_id"]
    keyed = events.dropna(subset=key)
    catalog = matches.select(*[F.col(c).alias(k) for c, k in zip(MATCH_COLUMNS, PROBE_KEYS)], "song_id", "artist_id")
    ids = rows_with_keys_of(keyed, catalog, PROBE_KEYS)
    resolved = keyed.join(F.broadcast(ids), list(PROBE_KEYS), "left")
    firsts = first_per_key(resolved, key, ORDER, [*FIRST_EVENT_VALUES, "song_id", "artist_id"])
    stored = rows_with_keys_of(keyed, songplays.select(*key), key)
    return songplay_rows(firsts.join(F.broadcast(stored), key, "left_anti"))


MAX_BROADCAST_BYTES = 100_000_000
"""Probes are broadcast up to this measured size; beyond it they are joined by shuffle."""
MAX_POPULAR = 1000
"""Songs with more than one in this many plays, so at most this many songs, always stay out of that shuffle."""


def song_bytes() -> Column:
    """About how much memory the songs that events name take, repeats included."""
    return F.sum(F.coalesce(F.octet_length("song"), F.lit(0)) + F.coalesce(F.octet_length("artist"), F.lit(0)) + 100)


def probe_bytes(events: DataFrame) -> int:
    """:func:`song_bytes` of ``events``."""
    return events.agg(song_bytes()).first()[0] or 0


def is_popular(probes: DataFrame, limit: int) -> Column:
    """Whether a song of ``probes`` is among the most played: as many as take at
    most ``limit`` bytes, and all with a large share of the ``_plays``."""
    size = song_bytes().alias("size")  # one row per number of plays, so that few rows are summed up in order
    named = probes.select("_plays", F.col("_probe_song").alias("song"), F.col("_probe_artist").alias("artist"))
    counts = named.groupBy("_plays").agg(size, (F.count(F.lit(1)) * F.col("_plays")).alias("plays"))
    taken = counts.withColumn("taken", F.sum("size").over(Window.orderBy(F.desc("_plays"))))
    least = F.min(F.when(F.col("taken") <= limit, F.col("_plays")))
    least, total = taken.agg(least, F.sum("plays")).first()
    often = F.col("_plays") * MAX_POPULAR > (total or 0)
    return often if least is None else often | (F.col("_plays") >= least)


def resolve_bounded(
    events: DataFrame, matches: DataFrame, limit: int = MAX_BROADCAST_BYTES, size: int | None = None
) -> DataFrame:
    """``events`` plus the ids of their songs, by a plan that keeps a very popular song from landing in
    one task and never shuffles the catalog for a small batch.

    The distinct ``(song, artist, length)`` probes take at most the bytes of
    the events' own, or are written out and measured. Within ``limit`` they
    are broadcast into the catalog scan, and the hits (at most one per probe)
    are broadcast back to the events. Above the limit the probes are resolved
    by shuffle. The hits are then broadcast if they take less than it; if not,
    only the most played songs that fit are, and the other plays are shuffled. Events that name no song stay out of
    the joins. Matches without a ``duration`` are found by song and artist
    alone. ``size`` is what :func:`probe_bytes` gives, where known."""
    keys = [k for k, c in zip(PROBE_KEYS, MATCH_COLUMNS) if c in matches.columns]
    named = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    others = events.where(~named)
    events = events.where(named)
    # the probe columns are renamed, as the probes come from ``events`` itself
    probes = events.groupBy(*[F.col(k).alias(f"_probe_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_plays"))
    small = (probe_bytes(events) if size is None else size) <= limit
    if not small:
        probes = materialize(probes, "probes")
        small = probe_bytes(probes.select(*[F.col(f"_probe_{k}").alias(k) for k in keys])) <= limit
    m = matches.select(*MATCH_COLUMNS[: len(keys)], "song_id", "artist_id")
    on = [m[c] == probes[f"_probe_{k}"] for c, k in zip(MATCH_COLUMNS, keys)]
    columns = [*[f"_probe_{k}" for k in keys], "song_id", "artist_id"]

    def join_back(plays: DataFrame, resolved: DataFrame, how: str) -> DataFrame:
        same = [F.col(k) == F.col(f"_probe_{k}") for k in keys]
        ids = [] if how == "left_anti" else ["song_id", "artist_id"]
        return plays.join(resolved, same, how).select(*plays.columns, *ids)

    if small:
        hits = m.join(F.broadcast(probes), on, "inner").select(*columns)
        joined = join_back(events, F.broadcast(hits), "left")
    else:
        resolved = materialize(probes.join(m, on, "left").select(*columns, "_plays"), "resolved-probes")
        hits = resolved.where(F.col("song_id").isNotNull() | F.col("artist_id").isNotNull())
        if probe_bytes(hits.select(*[F.col(f"_probe_{k}").alias(k) for k in keys])) <= limit:
            joined = join_back(events, F.broadcast(hits), "left")
        else:
            often = is_popular(resolved, limit)
            popular = F.broadcast(resolved.where(often))
            others_played = join_back(events, popular, "left_anti")
            joined = join_back(events, popular, "inner").unionAll(
                join_back(others_played, resolved.where(~often), "left")
            )
    ids = [F.lit(None).cast(m.schema[c].dataType).alias(c) for c in ("song_id", "artist_id")]
    return joined.unionAll(others.select("*", *ids))
