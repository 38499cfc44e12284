"""Table lifecycle: create, drop, reset, replace and staging overwrite."""

import uuid

from helpers import log, logs_df
from playmart.jobs import warehouse as warehouse_jobs
from playmart.jobs.warehouse import replace_staging
from playmart.plans.warehouse import Warehouse, fresh_warehouse
from playmart.sources.scratch import new_location, scratch_scope
from playmart.schema import DROP_ORDER, TABLES


def test_fresh_warehouse_has_the_seven_tables(spark):
    wh = fresh_warehouse(spark)
    assert all(wh.exists(t) for t in TABLES)
    listing = wh.listing().collect()
    assert len(listing) == sum(len(spec.columns) for spec in TABLES.values())
    assert {r["rows"] for r in listing} == {0}
    songplays = [(r["column_pos"], r["column_name"], r["data_type"]) for r in listing if r["table_name"] == "songplays"]
    assert songplays[:2] == [(1, "start_time", "timestamp_ntz"), (2, "user_id", "bigint")]


def test_drop_tables_reports_what_existed(spark, tables_dir):
    rows = {r["table_name"]: (r["existed"], r["exists"]) for r in warehouse_jobs.drop_tables(spark, tables_dir).collect()}
    assert set(rows) == set(DROP_ORDER)
    assert rows["staging_songs"] == (False, False) and rows["staging_events"] == (False, False)
    assert all(rows[t] == (True, False) for t in ("artists", "songs", "users", "songplays", "time"))


def test_reset_empties_everything_and_is_repeatable(spark, tables_dir):
    first = warehouse_jobs.reset_warehouse(spark, tables_dir).collect()
    second = warehouse_jobs.reset_warehouse(spark, tables_dir).collect()
    assert first == second
    assert {r["rows"] for r in first} == {0}
    assert {r["table_name"] for r in first} == set(TABLES)


def test_replace_staging_leaves_nothing_of_the_first_batch(spark):
    wh = fresh_warehouse(spark)
    first = logs_df(spark, [log("a.json", 1, 1000, user="1"), log("a.json", 2, 2000, user="2")])
    second = logs_df(spark, [log("b.json", 1, 3000, user="3"), log("b.json", 1, 3000, user="3")])
    got = replace_staging(wh, [first, second]).collect()
    assert [r["user_id"] for r in got] == [3, 3]


def test_replace_swaps_in_a_new_version_and_recovers(spark):
    wh = fresh_warehouse(spark)
    users = spark.createDataFrame([(1, "A", "B", "F", "free")], TABLES["users"].struct())
    wh.append("users", users)
    current = wh.read("users")
    wh.replace("users", current.withColumn("level", current["level"].substr(1, 2)))
    assert [r["level"] for r in wh.read("users").collect()] == ["fr"]
    # a swap that stopped after the drop is finished when the warehouse is opened again
    spark.sql(f"ALTER TABLE {wh.qualified('users')} RENAME TO {wh.qualified('users__next')}")
    reopened = Warehouse.open(spark, wh.database)
    assert [r["level"] for r in reopened.read("users").collect()] == ["fr"]


def test_query_sql_sees_the_star_tables(spark, tables_dir):
    got = warehouse_jobs.query_sql(spark, tables_dir, "SELECT COUNT(*) AS n FROM songplays JOIN time USING (start_time)")
    assert got.first()["n"] > 0


def test_new_locations_are_unique(spark):
    a, b = new_location(spark, "x"), new_location(spark, "x")
    assert a != b and uuid.UUID(a.rsplit("-", 1)[1])


def test_create_tables_keeps_existing_rows(spark, tables_dir):
    rows = {r["table_name"]: r["rows"] for r in warehouse_jobs.create_tables(spark, tables_dir).collect()}
    assert rows["staging_songs"] == 0 and rows["staging_events"] == 0
    assert rows["songplays"] > 0 and rows["users"] > 0


def test_a_warehouse_made_in_a_scratch_scope_goes_with_it(spark):
    kept = fresh_warehouse(spark)
    with scratch_scope(spark):
        inner = fresh_warehouse(spark)
        assert inner.exists("users")
    assert kept.exists("users") and not spark.catalog.databaseExists(inner.database)
