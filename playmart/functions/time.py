"""Time conversion and calendar parts.

Event times arrive as epoch milliseconds. The warehouse stores them as
zone-less (``TIMESTAMP_NTZ``) wall-clock times. The conversion is done with
NTZ arithmetic, so neither the session time zone nor the machine's zone can
shift the result.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"  # the epoch as a zone-less timestamp


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(at: datetime.datetime) -> Column:
    """``at``, which has no zone, as a zone-less timestamp."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds -> UTC wall time without zone, milliseconds kept.

    ``1702857600000`` becomes ``2023-12-18 00:00:00.000``. NULL stays NULL.
    """
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def epoch_ms_to_local(ms: Column | str, tz: str) -> Column:
    """Epoch milliseconds -> wall-clock time in the named zone ``tz``, without
    zone, by that zone's rules including daylight saving.

    Where a zone repeats an hour at the end of daylight saving, two instants
    get the same wall time; UTC is therefore the loaders' default.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_ms_to_utc(ms))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week: weeks start on Monday and week 1 holds the year's first
    Thursday (2023-12-31 is week 52, 2024-01-01 and 2018-12-31 are week 1)."""
    return F.weekofyear(_col(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6 (set-based loader)."""
    return F.dayofweek(_col(ts)) - 1


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6 (row loader)."""
    return F.weekday(_col(ts))


def calendar_columns(ts: Column | str, weekday: str = "sunday0") -> list[Column]:
    """The calendar dimension's columns for a timestamp column, in table order:
    hour, day (of month), week (ISO), month, year (calendar), weekday."""
    t = _col(ts)
    if weekday == "sunday0":
        wd = weekday_sunday0(t)
    elif weekday == "monday0":
        wd = weekday_monday0(t)
    else:
        raise ValueError(f"weekday numbering must be 'sunday0' or 'monday0', not {weekday!r}")
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        wd.cast("int").alias("weekday"),
    ]
