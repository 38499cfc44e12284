"""Pipe-delimited text: bulk export and load of staged rows.

Format, one record per row:

* fields in table column order, separated by ``|``;
* NULL is written as ``\\N``;
* a string that is empty, holds ``|``, a double quote, a backslash or a line
  break, or starts or ends with white space, is written in double quotes,
  with a quote doubled. A backslash becomes ``\\s``, a line feed ``\\n`` and a
  carriage return ``\\r``, so a record is always one line, ``\\N`` can only mean
  NULL, and the text ``\\N`` round-trips. Any other value is written as it is;
* numbers in Spark's shortest round-trip form, timestamps as
  ``yyyy-MM-dd HH:mm:ss.SSS``.

Lines are built with column expressions and written by Spark's text writer;
they are read back by Spark's CSV reader. As no record spans lines, several
tasks share the work on one large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

SEP = "|"
NULL = "\\N"
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
#: Backslash first, to write; the other way round, to read.
_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))
_NEEDS_QUOTES = r'^$|[|"\\\r\n]|^\s|\s$'


def _encode(c: str, dtype) -> Column:
    col = F.col(c)
    if isinstance(dtype, StringType):
        escaped = F.replace(col, F.lit('"'), F.lit('""'))
        for plain, code in _ESCAPES:
            escaped = F.replace(escaped, F.lit(plain), F.lit(code))
        text = F.when(col.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(col)
    elif isinstance(dtype, (TimestampNTZType, TimestampType)):
        text = F.date_format(col, TS_FORMAT)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL))


def delimited_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row of ``df`` in the delimited format."""
    parts = [_encode(f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(SEP, *parts).alias("line"))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text files into the new folder ``path``."""
    delimited_lines(df).write.mode("errorifexists").text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load delimited text into typed columns by position: ``\\N`` is NULL,
    quoted fields are unquoted, spaces and line breaks are kept. A record with the wrong number of fields fails the job."""
    as_text = StructType([f.__class__(f.name, StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .options(
            sep=SEP,
            quote='"',
            escape='"',
            nullValue=NULL,
            emptyValue="",
            lineSep="\n",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="FAILFAST",
            enforceSchema="true",
        )
        .csv(path)
    )
    out = []
    for f in schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, StringType):
            value = col
            for plain, code in reversed(_ESCAPES):
                value = F.replace(value, F.lit(code), F.lit(plain))
        elif isinstance(f.dataType, TimestampNTZType):
            value = F.to_timestamp_ntz(col, F.lit(TS_FORMAT))
        elif isinstance(f.dataType, TimestampType):
            value = F.to_timestamp(col, TS_FORMAT)
        else:
            value = col.cast(f.dataType)
        out.append(value.alias(f.name))
    return raw.select(*out)
