"""Column expressions on fixed values, including the edge dates and texts."""

import datetime

import pytest
from pyspark.sql import functions as F

from playmart.functions import (
    calendar_columns,
    char_len,
    epoch_ms_to_local,
    epoch_ms_to_utc,
    longer_than,
    nan_text_to_null,
    nan_to_null,
    normalize_nulls,
    to_int32,
    weekday_monday0,
    weekday_sunday0,
)


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_epoch_ms_to_utc_ignores_the_session_zone(spark):
    assert one(spark, epoch_ms_to_utc, 1702857600000, "bigint") == datetime.datetime(2023, 12, 18)
    assert one(spark, epoch_ms_to_utc, 1702857600123, "bigint") == datetime.datetime(2023, 12, 18, 0, 0, 0, 123000)
    assert one(spark, epoch_ms_to_utc, None, "bigint") is None
    assert one(spark, epoch_ms_to_utc, -1, "bigint") == datetime.datetime(1969, 12, 31, 23, 59, 59, 999000)


def test_epoch_ms_to_local_follows_daylight_saving(spark):
    winter = one(spark, lambda c: epoch_ms_to_local(c, "America/New_York"), 1702857600000, "bigint")
    summer = one(spark, lambda c: epoch_ms_to_local(c, "America/New_York"), 1689000000000, "bigint")
    assert winter == datetime.datetime(2023, 12, 17, 19, 0)
    assert summer == datetime.datetime(2023, 7, 10, 10, 40)


@pytest.mark.parametrize(
    "day,week,year,sunday0,monday0",
    [
        ("2023-01-01", 52, 2023, 0, 6),  # Sunday
        ("2018-12-31", 1, 2018, 1, 0),  # Monday in ISO week 1 of 2019
        ("2023-12-31", 52, 2023, 0, 6),
        ("2024-01-01", 1, 2024, 1, 0),
        ("2023-12-24", 51, 2023, 0, 6),
        ("2024-02-10", 6, 2024, 6, 5),  # Saturday
    ],
)
def test_calendar_parts(spark, day, week, year, sunday0, monday0):
    df = spark.createDataFrame([(day,)], "d string").select(F.to_timestamp_ntz("d").alias("t"))
    bulk = df.select(*calendar_columns("t", "sunday0")).first()
    plays = df.select(*calendar_columns("t", "monday0")).first()
    assert (bulk["week"], bulk["year"], bulk["weekday"]) == (week, year, sunday0)
    assert plays["weekday"] == monday0
    assert df.select(weekday_sunday0("t"), weekday_monday0("t")).first() == (sunday0, monday0)


def test_calendar_rejects_unknown_numbering(spark):
    with pytest.raises(ValueError):
        calendar_columns("t", "tuesday0")


@pytest.mark.parametrize(
    "text,value",
    [
        ("39", 39),
        (" 12", 12),
        ("12 ", 12),
        ("+7", 7),
        ("-5", -5),
        ("007", 7),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("3000000000", None),
        ("", None),
        ("guest", None),
        ("1.0", None),
        ("12\n", None),
        ("\n12", None),
        ("1e3", None),
        (None, None),
    ],
)
def test_to_int32(spark, text, value):
    assert one(spark, to_int32, text, "string") == value


@pytest.mark.parametrize("text,value", [("NaN", None), ("nan", "nan"), (" NaN", " NaN"), ("", ""), (None, None)])
def test_nan_text(spark, text, value):
    assert one(spark, nan_text_to_null, text, "string") == value


def test_nan_number(spark):
    assert one(spark, nan_to_null, float("nan"), "double") is None
    assert one(spark, nan_to_null, 1.5, "double") == 1.5
    assert one(spark, nan_to_null, 0.0, "double") == 0.0


def test_normalize_nulls_keeps_order_and_other_types(spark):
    df = spark.createDataFrame([("NaN", float("nan"), 0, "")], "a string, b double, c int, d string")
    row = normalize_nulls(df).first()
    assert row == (None, None, 0, "")
    assert normalize_nulls(df, exclude=("a",)).first()["a"] == "NaN"


def test_lengths_count_characters_without_trailing_spaces(spark):
    assert one(spark, char_len, "Ночь   ", "string") == 4
    assert one(spark, char_len, "  ab", "string") == 4
    assert one(spark, lambda c: longer_than(c, 1), "F ", "string") is False
    assert one(spark, lambda c: longer_than(c, 1), "FM", "string") is True
    assert one(spark, lambda c: longer_than(c, 1), None, "string") is False
    assert one(spark, lambda c: longer_than(c, 256), "x" * 257, "string") is True
