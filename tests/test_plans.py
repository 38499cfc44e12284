"""Plan shape: no Python in the plans, no cartesian products, filters and
column pruning reach the parquet scan, keyed inserts read only the batch's
date partitions."""

import contextlib
import datetime
import importlib
import inspect
import io

import pytest

from playmart.plans.warehouse import fresh_warehouse

READ_ONLY_JOBS = ("playmart.jobs.records", "playmart.jobs.reports", "playmart.jobs.staging")
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _jobs():
    for module_name in READ_ONLY_JOBS:
        module = importlib.import_module(module_name)
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module_name and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_python_and_no_cartesian_products(spark, tables_dir, job):
    text = plan(job(spark, tables_dir))
    assert not [w for w in FORBIDDEN if w in text]


def test_play_filter_reaches_the_scan(spark, tables_dir):
    from playmart.jobs.records import filter_next_song

    text = plan(filter_next_song(spark, tables_dir))
    assert "EqualTo(page,NextSong)" in text
    assert "ReadSchema: struct<file_path:string,line_no:int,page:string,song:string,ts:bigint,userId:string>" in text


def test_reports_read_only_the_columns_they_need(spark, tables_dir):
    from playmart.jobs.reports import activity_by_hour

    text = plan(activity_by_hour(spark, tables_dir))
    assert "ReadSchema: struct<start_time:timestamp_ntz>" in text
    assert "ReadSchema: struct<start_time:timestamp_ntz,hour:int>" in text


def test_keyed_insert_reads_only_the_batch_dates(spark):
    wh = fresh_warehouse(spark)
    text = plan(wh.read_dates("time", [datetime.date(2023, 12, 18)]))
    assert "PartitionFilters: [isnotnull(start_date" in text and "2023-12-18" in text
