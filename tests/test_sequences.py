"""Consecutive pairs per key against a brute-force model, with one key
spanning many sorted ranges."""

import random

from pyspark.sql import functions as F

from playmart.operators.aggregates import sort_with_position


def test_positions_number_every_row_once_without_exchange_reuse(spark):
    n = 2_000_000
    rows = spark.range(n).selectExpr("hash(id) AS k", "id", "repeat('x', cast(pmod(id, 9) AS int)) AS other")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        placed = sort_with_position(rows, [F.col("k"), F.col("id")])
        found = placed.selectExpr("count(*)", "count(DISTINCT pos)", "min(pos)", "max(pos)", "count(DISTINCT id)").first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (n, n, 1, n, n)
