"""Text to declared integer type.

The log carries the user id as text. The warehouse declares it a 32-bit
integer. Text that is not an integer in range gives NULL instead of failing
the job, so the row can be set aside and reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"  # optional sign, then ASCII decimal digits


def to_int32(c: Column | str) -> Column:
    """Parse text as a 32-bit signed integer, returned as ``bigint``.

    Surrounding spaces are ignored (``' 12'`` is 12). Anything else that is not
    an optional sign followed by decimal digits within range gives NULL:
    ``''``, ``'guest'``, ``'3000000000'``.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.trim(col)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int")).cast("bigint")


def is_int32_text(c: Column | str) -> Column:
    """True when :func:`to_int32` gives a value."""
    return to_int32(c).isNotNull()
