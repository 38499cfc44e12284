"""Projections from raw records to staging and star-table shapes.

Values are copied as they are; conversions live in ``playmart.functions`` and
the staging plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# song record field -> staging_songs column, in staging order
STAGING_SONG_COLUMNS = (
    ("song_id", "song_id"),
    ("title", "title"),
    ("artist_id", "artist_id"),
    ("year", "year"),
    ("duration", "duration"),
    ("artist_name", "name"),
    ("artist_location", "location"),
    ("artist_latitude", "latitude"),
    ("artist_longitude", "longitude"),
)

# log field -> staging_events column, in staging order
STAGING_EVENT_COLUMNS = (
    ("ts", "start_time"),
    ("userId", "user_id"),
    ("level", "level"),
    ("sessionId", "session_id"),
    ("location", "location"),
    ("userAgent", "user_agent"),
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("gender", "gender"),
    ("song", "song"),
    ("artist", "artist"),
    ("length", "length"),
)

ARTIST_COLUMNS = (
    ("artist_id", "artist_id"),
    ("artist_name", "name"),
    ("artist_location", "location"),
    ("artist_latitude", "latitude"),
    ("artist_longitude", "longitude"),
)

SONG_COLUMNS = (
    ("song_id", "song_id"),
    ("title", "title"),
    ("artist_id", "artist_id"),
    ("year", "year"),
    ("duration", "duration"),
)

USER_COLUMNS = (
    ("userId", "user_id"),
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("gender", "gender"),
    ("level", "level"),
)

# staged-event column -> songplays column (the ids come from the catalog match)
SONGPLAY_EVENT_COLUMNS = (
    "start_time",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
    "song",
    "artist",
)


def rename(df: DataFrame, mapping, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``keep`` unchanged, then each ``(source, target)`` pair renamed."""
    return df.select(*keep, *[F.col(s).alias(t) for s, t in mapping])


def project_staging_songs(songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nine of the ten song fields under staging names (``num_songs`` dropped)."""
    return rename(songs, STAGING_SONG_COLUMNS, keep)


def project_staging_events(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Twelve of the eighteen log fields, camelCase to snake_case, ``ts`` to
    ``start_time``, values unconverted."""
    return rename(logs, STAGING_EVENT_COLUMNS, keep)


def project_artists(songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five artist columns of each song record."""
    return rename(songs, ARTIST_COLUMNS, keep)


def project_songs(songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five song columns of each song record."""
    return rename(songs, SONG_COLUMNS, keep)


def project_users(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five user columns of each log record."""
    return rename(logs, USER_COLUMNS, keep)


def project_songplays(events: DataFrame) -> DataFrame:
    """Fact-shaped rows from staged events that already carry the resolved
    ``song_id`` and ``artist_id``; columns in table order."""
    return events.select(
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
        "song",
        "artist",
    )
