"""Staging: raw records -> typed, checked batches.

A batch keeps each record's origin (``file_path``, ``line_no``) as its arrival
order, the staged columns, and ``reason``: the first rule the row breaks, or
NULL. From one batch come

* the staging table content (rows that fit the declared column types),
* the quarantine list (every row with a reason), and
* the rows the star-table loads use (rows without a reason).

Two loader profiles read the raw records differently:

``bulk`` (set-based)
    every record; song ids ``''`` and logged-out events (``userId`` ``''``)
    dropped; the text ``'NaN'`` and numeric NaN read as NULL; all pages kept.
``plays`` (row loader)
    the first record of each song file, ``''`` kept as a song id, text kept as
    it is; events are plays only, and plays without a time or an integer user
    id are set aside. User 0 is an ordinary user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_local, epoch_ms_to_utc, longer_than, nan_to_null, normalize_nulls, to_int32
from playmart.operators.filters import (
    filter_identified_events,
    filter_identified_songs,
    first_record_per_file,
    is_empty_record,
    is_play,
)
from playmart.operators.projections import STAGING_EVENT_COLUMNS, STAGING_SONG_COLUMNS
from playmart.schema import ORIGIN_FIELDS, STAGING_EVENTS, STAGING_SONGS

PROFILES = ("bulk", "plays")


def _declared_lengths(mapping, spec) -> dict[str, int]:
    """Raw field -> declared length of the staging column it lands in."""
    lengths = {c.name: c.length for c in spec.columns if c.length}
    return {raw: lengths[staged] for raw, staged in mapping if staged in lengths}


# Declared lengths checked on raw song and log fields (raw name -> characters).
SONG_LENGTHS = _declared_lengths(STAGING_SONG_COLUMNS, STAGING_SONGS)
EVENT_LENGTHS = _declared_lengths(STAGING_EVENT_COLUMNS, STAGING_EVENTS)


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def song_too_long() -> Column:
    return _any([longer_than(c, n) for c, n in SONG_LENGTHS.items()])


def event_too_long() -> Column:
    return _any([longer_than(c, n) for c, n in EVENT_LENGTHS.items()])


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")


# ------------------------------------------------------------------ songs


def song_batch(song_records: DataFrame, profile: str = "bulk") -> DataFrame:
    """Song records as a staged batch: origin, the nine staging columns,
    ``too_long`` and ``reason`` (``song_id_null``, ``artist_id_null``,
    ``too_long``; first that applies)."""
    _check_profile(profile)
    if profile == "bulk":
        rows = normalize_nulls(filter_identified_songs(song_records), exclude=ORIGIN_FIELDS)
    else:
        rows = first_record_per_file(song_records)
        # numeric NaN coordinates and durations are stored as NULL in both profiles
        rows = rows.select(
            *[nan_to_null(c).alias(c) if c in ("artist_latitude", "artist_longitude", "duration") else F.col(c)
              for c in rows.columns]
        )
    too_long = song_too_long()
    reason = (
        F.when(F.col("song_id").isNull(), F.lit("song_id_null"))
        .when(F.col("artist_id").isNull(), F.lit("artist_id_null"))
        .when(too_long, F.lit("too_long"))
    )
    return rows.select(
        *ORIGIN_FIELDS,
        *[F.col(s).alias(t) for s, t in STAGING_SONG_COLUMNS],
        too_long.alias("too_long"),
        reason.alias("reason"),
    )


def staged_songs(batch: DataFrame) -> DataFrame:
    """Content of ``staging_songs``: every batch row whose values fit the
    declared lengths, repeats included."""
    return batch.where(~F.col("too_long")).select(*STAGING_SONGS.column_names)


def loadable_songs(batch: DataFrame) -> DataFrame:
    """Batch rows without a violation, with their origin, for the loads."""
    return batch.where(F.col("reason").isNull()).drop("too_long", "reason")


# ------------------------------------------------------------------ events


def event_batch(log_records: DataFrame, profile: str = "bulk", tz: str = "UTC") -> DataFrame:
    """Log records as a staged batch: origin, the twelve staging columns,
    ``fits`` (the user id parses and lengths are within bounds) and ``reason``.

    bulk reasons, first that applies: ``user_id_not_int``, ``too_long``,
    ``user_id_null``, ``user_id_zero``, ``start_time_null``.
    plays reasons: ``user_id_not_int``, ``user_id_null``, ``start_time_null``.

    ``tz`` is the zone of the stored wall-clock times; UTC by default.
    """
    _check_profile(profile)
    if profile == "bulk":
        rows = normalize_nulls(
            filter_identified_events(log_records.where(~is_empty_record())), exclude=ORIGIN_FIELDS
        )
    else:
        rows = log_records.where(is_play()).withColumn("length", nan_to_null("length"))
    user_id = to_int32("userId")
    not_int = F.col("userId").isNotNull() & user_id.isNull()
    start = epoch_ms_to_utc("ts") if tz == "UTC" else epoch_ms_to_local("ts", tz)
    if profile == "bulk":
        too_long = event_too_long()
        reason = (
            F.when(not_int, F.lit("user_id_not_int"))
            .when(too_long, F.lit("too_long"))
            .when(F.col("userId").isNull(), F.lit("user_id_null"))
            .when(user_id == F.lit(0), F.lit("user_id_zero"))
            .when(F.col("ts").isNull(), F.lit("start_time_null"))
        )
        fits = ~not_int & ~too_long
    else:
        reason = (
            F.when(not_int, F.lit("user_id_not_int"))
            .when(F.col("userId").isNull(), F.lit("user_id_null"))
            .when(F.col("ts").isNull(), F.lit("start_time_null"))
        )
        fits = ~not_int
    converted = {"ts": start.alias("start_time"), "userId": user_id.alias("user_id")}
    return rows.select(
        *ORIGIN_FIELDS,
        *[converted.get(s, F.col(s).alias(t)) for s, t in STAGING_EVENT_COLUMNS],
        fits.alias("fits"),
        reason.alias("reason"),
    )


def staged_events(batch: DataFrame) -> DataFrame:
    """Content of ``staging_events``: batch rows whose user id parses and whose
    values fit the declared lengths, all pages, repeats included."""
    return batch.where(F.col("fits")).select(*STAGING_EVENTS.column_names)


def loadable_events(batch: DataFrame) -> DataFrame:
    """Batch rows without a violation, with their origin, for the loads."""
    return batch.where(F.col("reason").isNull()).drop("fits", "reason")


# ------------------------------------------------------------------ quarantine


def quarantine(songs: DataFrame, events: DataFrame) -> DataFrame:
    """Rows a load sets aside: one row per distinct (table_name, file_path,
    line_no) with the first rule it breaks. ``songs`` and ``events`` are
    batches from :func:`song_batch` and :func:`event_batch`."""
    s = songs.where(F.col("reason").isNotNull()).select(
        F.lit("song_records").alias("table_name"), *ORIGIN_FIELDS, "reason"
    )
    e = events.where(F.col("reason").isNotNull()).select(
        F.lit("log_records").alias("table_name"), *ORIGIN_FIELDS, "reason"
    )
    return s.unionByName(e).distinct()


class ViolationError(ValueError):
    """Raised by a load with ``on_violation='error'`` when the batch holds rows
    that would break a key, a NOT NULL, a reference or a declared type."""
