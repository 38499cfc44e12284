"""JSON and delimited-text sources on files the tests write themselves."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import LOG_SCHEMA, log, logs_df
from playmart.operators.filters import stop_at_empty_record
from playmart.sources.scratch import new_location
from playmart.schema import  STAGING_EVENTS
from playmart.sources.delimited import delimited_lines, read_delimited, write_delimited


def write_files(files: dict) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    return root


def test_stop_at_empty_record(spark):
    rows = [log("a.json", 1, 1), log("a.json", 2, 2), log("b.json", 1, 3), log("b.json", 3, 5)]
    empty = {f.name: None for f in LOG_SCHEMA.fields}
    empty.update(file_path="b.json", line_no=2)
    kept = stop_at_empty_record(logs_df(spark, rows + [empty]))
    assert sorted((r["file_path"], r["line_no"]) for r in kept.collect()) == [("a.json", 1), ("a.json", 2), ("b.json", 1)]


# Made-up values for the test, including deliberately mis-decoded text.
TRICKY = [
    "plain",
    "",
    None,
    "pipe|inside",
    'say "hi"',
    "back\\slash",
    "\\N",
    "\\\\N",
    "line\nbreak",
    "cr\r\nlf",
    "  padded  ",
    '"Mozilla/5.0 (X11; Linux)"',
    "Ночь – mis-decoded Ã©",
    "trailing\\",
]


def test_delimited_round_trip(spark):
    rows = [
        (None if i % 5 == 0 else 1702857600123 + i, i, t, i, t, t, t, t, "F" if i % 2 else None, t, t, 1.0 / (i + 1))
        for i, t in enumerate(TRICKY)
    ]
    raw = spark.createDataFrame(
        rows,
        "ts long, user_id bigint, level string, session_id int, location string, user_agent string, "
        "first_name string, last_name string, gender string, song string, artist string, length double",
    )
    staged = raw.select(
        F.timestamp_add("MILLISECOND", F.col("ts"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "start_time"
        ),
        *raw.columns[1:],
    )
    folder = new_location(spark, "delimited-test")
    write_delimited(staged, folder)
    back = read_delimited(spark, folder, STAGING_EVENTS.struct())
    assert back.schema == STAGING_EVENTS.struct()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, staged.collect()), key=repr)
    assert delimited_lines(staged).count() == len(TRICKY)


@pytest.mark.parametrize("text", ["a\rb", "a\nb", "a\r\nb", "\r", "x\r\n"])
def test_first_line_break_of_an_export_round_trips(spark, text):
    from pyspark.sql.types import IntegerType, StringType, StructType

    schema = StructType().add("n", IntegerType()).add("s", StringType())
    folder = new_location(spark, "delimited-test")
    rows = [(1, text), (2, "plain"), (3, None)]
    write_delimited(spark.createDataFrame(rows, schema).coalesce(1), folder)
    assert sorted(map(tuple, read_delimited(spark, folder, schema).collect())) == rows


def test_one_large_export_file_is_read_by_several_tasks(spark):
    from pyspark.sql.types import IntegerType, StringType, StructType

    schema = StructType().add("n", IntegerType()).add("s", StringType())
    folder = new_location(spark, "delimited-test")
    rows = spark.range(20_000).selectExpr("int(id) AS n", "concat('a\\\\n', id, '\\n\\r|b') AS s")
    write_delimited(rows.coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = read_delimited(spark, folder, schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 1
        assert back.exceptAll(rows).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
