"""Table definitions: input record schemas and the seven warehouse tables.

Each warehouse table is declared once here, with column types, declared string
lengths, required (NOT NULL) columns, key and references. DDL, integrity
checks and listings are all derived from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# ---------------------------------------------------------------- raw inputs

SONG_FIELDS = StructType(
    [
        StructField("num_songs", IntegerType()),
        StructField("artist_id", StringType()),
        StructField("artist_latitude", DoubleType()),
        StructField("artist_longitude", DoubleType()),
        StructField("artist_location", StringType()),
        StructField("artist_name", StringType()),
        StructField("song_id", StringType()),
        StructField("title", StringType()),
        StructField("duration", DoubleType()),
        StructField("year", IntegerType()),
    ]
)
"""One JSON record of the song catalog."""

LOG_FIELDS = StructType(
    [
        StructField("artist", StringType()),
        StructField("auth", StringType()),
        StructField("firstName", StringType()),
        StructField("gender", StringType()),
        StructField("itemInSession", IntegerType()),
        StructField("lastName", StringType()),
        StructField("length", DoubleType()),
        StructField("level", StringType()),
        StructField("location", StringType()),
        StructField("method", StringType()),
        StructField("page", StringType()),
        StructField("registration", DoubleType()),
        StructField("sessionId", IntegerType()),
        StructField("song", StringType()),
        StructField("status", IntegerType()),
        StructField("ts", LongType()),
        StructField("userAgent", StringType()),
        StructField("userId", StringType()),
    ]
)
"""One JSON line of the listening log. ``userId`` is text in the log."""

ORIGIN_FIELDS = ("file_path", "line_no")
"""Every raw record carries the file and 1-based line it came from. Arrival
order is file path, then line; rows equal in both are copies."""

ARRIVAL_ORDER = ORIGIN_FIELDS

# ---------------------------------------------------------------- warehouse


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str  # Spark SQL type name
    length: int | None = None  # declared VARCHAR / CHAR length
    required: bool = False  # NOT NULL


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    date_partitioned: bool = False  # stored with a start_date partition column
    staging: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl_columns(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def struct(self) -> StructType:
        from pyspark.sql.types import _parse_datatype_string

        return StructType(
            [StructField(c.name, _parse_datatype_string(c.dtype)) for c in self.columns]
        )


def _c(name, dtype, length=None, required=False):
    return Column(name, dtype, length, required)


STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        _c("song_id", "string", 64),
        _c("title", "string", 256),
        _c("artist_id", "string", 64),
        _c("year", "int"),
        _c("duration", "double"),
        _c("name", "string", 256),
        _c("location", "string", 256),
        _c("latitude", "double"),
        _c("longitude", "double"),
    ),
    staging=True,
)

STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        _c("start_time", "timestamp_ntz"),
        _c("user_id", "bigint"),
        _c("level", "string", 32),
        _c("session_id", "int"),
        _c("location", "string"),
        _c("user_agent", "string"),
        _c("first_name", "string", 64),
        _c("last_name", "string", 64),
        _c("gender", "string", 1),
        _c("song", "string"),
        _c("artist", "string"),
        _c("length", "double"),
    ),
    staging=True,
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        _c("start_time", "timestamp_ntz", required=True),
        _c("user_id", "bigint", required=True),
        _c("level", "string"),
        _c("song_id", "string", 64),
        _c("artist_id", "string", 64),
        _c("session_id", "int"),
        _c("location", "string"),
        _c("user_agent", "string"),
        _c("song", "string"),
        _c("artist", "string"),
    ),
    key=("start_time", "user_id"),
    references=(
        Reference("user_id", "users", "user_id"),
        Reference("song_id", "songs", "song_id"),
        Reference("artist_id", "artists", "artist_id"),
    ),
    date_partitioned=True,
)

USERS = TableSpec(
    "users",
    (
        _c("user_id", "bigint", required=True),
        _c("first_name", "string", 64),
        _c("last_name", "string", 64),
        _c("gender", "string", 1),
        _c("level", "string", 32),
    ),
    key=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        _c("song_id", "string", 64, required=True),
        _c("title", "string", 256),
        _c("artist_id", "string", 64),
        _c("year", "int"),
        _c("duration", "double"),
    ),
    key=("song_id",),
    references=(Reference("artist_id", "artists", "artist_id"),),
)

ARTISTS = TableSpec(
    "artists",
    (
        _c("artist_id", "string", 64, required=True),
        _c("name", "string", 256),
        _c("location", "string", 256),
        _c("latitude", "double"),
        _c("longitude", "double"),
    ),
    key=("artist_id",),
)

TIME = TableSpec(
    "time",
    (
        _c("start_time", "timestamp_ntz", required=True),
        _c("hour", "int"),
        _c("day", "int"),
        _c("week", "int"),
        _c("month", "int"),
        _c("year", "int"),
        _c("weekday", "int"),
    ),
    key=("start_time",),
    date_partitioned=True,
)

LEVEL_HISTORY = TableSpec(
    "level_history",
    (
        _c("user_id", "bigint", required=True),
        _c("level", "string", required=True),
        _c("valid_from", "timestamp_ntz", required=True),
        _c("valid_to", "timestamp_ntz"),
        _c("facts", "bigint"),
    ),
    key=("user_id", "valid_from"),
    references=(Reference("user_id", "users", "user_id"),),
)
"""Kept up to date by every load once it has been created; see
:func:`playmart.plans.listeners.update_level_history`."""

LISTENER_DAYS = TableSpec(
    "listener_days", (_c("day", "date", required=True), _c("listeners", "binary", required=True)), key=("day",)
)
"""A sketch of the distinct listeners of each day; see
:func:`playmart.plans.listeners.add_listener_days`."""

# Creation order; parents before children.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (STAGING_SONGS, STAGING_EVENTS, USERS, ARTISTS, SONGS, SONGPLAYS, TIME)
}

# Tables that a warehouse holds only if asked to.
OPTIONAL_TABLES: dict[str, TableSpec] = {t.name: t for t in (LEVEL_HISTORY, LISTENER_DAYS)}

# Drop order; children before parents.
DROP_ORDER = ("staging_songs", "staging_events", "time", "songplays", "songs", "artists", "users")

STAR_TABLES = ("artists", "songs", "time", "users", "songplays")

PARTITION_COLUMN = "start_date"
"""Storage partition column of the date-partitioned tables: the calendar date
of ``start_time``. A key always falls in one date, so keyed inserts only read
the dates present in the batch."""
