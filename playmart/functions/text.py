"""Declared string lengths.

Columns declared ``VARCHAR(n)`` or ``CHAR(n)`` hold at most ``n`` characters.
Length is counted in Unicode characters, and trailing spaces do not count
(a ``CHAR`` column pads with them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_len(c: Column | str) -> Column:
    """Characters of the value with trailing spaces removed; NULL for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(F.rtrim(col))


def longer_than(c: Column | str, n: int) -> Column:
    """True when a non-NULL value exceeds ``n`` characters, else False."""
    return F.coalesce(char_len(c) > F.lit(n), F.lit(False))
