"""Column expressions shared by every job. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from playmart.functions.nulls import normalize_nulls, nan_to_null, nan_text_to_null
from playmart.functions.text import char_len, longer_than
from playmart.functions.time import (
    calendar_columns,
    epoch_ms_to_local,
    epoch_ms_to_utc,
    iso_week,
    wall_time,
    weekday_monday0,
    weekday_sunday0,
)
from playmart.functions.types import is_int32_text, to_int32

__all__ = [
    "calendar_columns",
    "char_len",
    "epoch_ms_to_local",
    "epoch_ms_to_utc",
    "is_int32_text",
    "iso_week",
    "longer_than",
    "nan_text_to_null",
    "nan_to_null",
    "normalize_nulls",
    "to_int32",
    "wall_time",
    "weekday_monday0",
    "weekday_sunday0",
]
