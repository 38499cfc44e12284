"""Row filters over raw records and staged rows.

All are plain predicates, so Catalyst pushes them into the parquet scan where
the column is stored (``PushedFilters``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schema import LOG_FIELDS, SONG_FIELDS

PLAY_PAGE = "NextSong"  # page name of a play event; compared exactly


def is_play() -> Column:
    """The event is a play: page is exactly ``'NextSong'``. NULL for a NULL
    page, which a filter drops; a plain equality is pushed into the scan."""
    return F.col("page") == F.lit(PLAY_PAGE)


def is_empty_record(fields=LOG_FIELDS) -> Column:
    """Every record field is NULL (only the file and line are known): the
    record was an empty JSON object."""
    return reduce(lambda a, b: a & b, [F.col(f.name).isNull() for f in fields.fields])


def filter_next_song(logs: DataFrame) -> DataFrame:
    """Play events only, by exact page name."""
    return logs.where(is_play())


def filter_non_empty(logs: DataFrame, fields=LOG_FIELDS) -> DataFrame:
    """Drop empty records."""
    return logs.where(~is_empty_record(fields))


def filter_identified_events(logs: DataFrame) -> DataFrame:
    """Drop logged-out events, whose ``userId`` is exactly ``''``. A NULL user id
    passes, as does ``' '``."""
    return logs.where(~F.col("userId").eqNullSafe(F.lit("")))


def filter_identified_songs(songs: DataFrame) -> DataFrame:
    """Drop catalog records whose ``song_id`` is exactly ``''``. NULL passes."""
    return songs.where(~F.col("song_id").eqNullSafe(F.lit("")))


def valid_user() -> Column:
    """User ids allowed in the user dimension: not NULL and not 0."""
    return F.col("user_id").isNotNull() & (F.col("user_id") != F.lit(0))


def filter_valid_users(df: DataFrame) -> DataFrame:
    """Keep NULL and zero ``user_id`` out of the user dimension."""
    return df.where(valid_user())


def drop_null_timestamps(df: DataFrame, column: str = "start_time") -> DataFrame:
    """Keep missing event times out of the calendar."""
    return df.where(F.col(column).isNotNull())


def stop_at_empty_record(logs: DataFrame, fields=LOG_FIELDS) -> DataFrame:
    """Opt-in truncation: an empty record ends its file, so it and every later
    line of that file are dropped.

    The first empty line per file is found with an aggregate (one small row per
    file) and joined back, so no file is ever gathered into one task.
    """
    stops = (
        logs.where(is_empty_record(fields))
        .groupBy("file_path")
        .agg(F.min("line_no").alias("_stop_line"))
    )
    return (
        logs.join(stops, "file_path", "left")
        .where(F.col("_stop_line").isNull() | (F.col("line_no") < F.col("_stop_line")))
        .drop("_stop_line")
    )


def first_record_per_file(songs: DataFrame, fields=SONG_FIELDS) -> DataFrame:
    """The record with the smallest line of each song file, as the row loader
    reads a song file. Copies of one line count once."""
    names = [f.name for f in fields.fields]
    first = F.min_by(F.struct(*names), F.col("line_no")).alias("_first")
    return (
        songs.groupBy("file_path")
        .agg(F.min("line_no").alias("line_no"), first)
        .select("file_path", "line_no", *[F.col(f"_first.{n}").alias(n) for n in names])
    )
