"""NULL normalisation.

Upstream producers write a missing value as JSON null, as the text ``'NaN'``
or as the number NaN. The set-based loader reads all three as NULL; an empty
string is a value and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

NAN_TEXT = "NaN"  # the exact, case-sensitive text that means "missing"


def nan_text_to_null(c: Column | str) -> Column:
    """The exact string ``'NaN'`` becomes NULL; ``'nan'``, ``' NaN'`` and ``''`` stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(NAN_TEXT), F.lit(None).cast("string")).otherwise(col)


def nan_to_null(c: Column | str) -> Column:
    """A floating-point NaN becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def normalize_nulls(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Apply :func:`nan_text_to_null` to every string column and
    :func:`nan_to_null` to every floating-point column, keeping column order.
    Columns named in ``exclude`` are left alone."""
    out = []
    for field in df.schema.fields:
        name = field.name
        if name in exclude:
            out.append(F.col(name))
        elif isinstance(field.dataType, StringType):
            out.append(nan_text_to_null(name).alias(name))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            out.append(nan_to_null(name).cast(field.dataType).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
