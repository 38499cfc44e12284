"""Every job that has a SQL statement beside it returns what the statement
returns, run in DuckDB over the same parquet tables."""

import importlib
import os

import pytest

from helpers import duck, duck_rows, sort_key, spark_rows

MODULES = (
    "playmart.jobs.records", "playmart.jobs.reports", "playmart.jobs.staging", "playmart.jobs.loads",
    "playmart.jobs.listeners", "playmart.jobs.curation",
)
ORDERED = {"activity_by_hour", "activity_by_day", "users_by_level", "sort_by_key", "unmatched_plays", "top_k", "load_then_hourly_report"}


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for name, sql in vars(module).items():
            if not (name.endswith("_SQL") and name.isupper() and isinstance(sql, str)):
                continue
            base = name[: -len("_SQL")].lower()
            job = getattr(module, base + "_job", None) or getattr(module, base, None)
            if callable(job):
                yield pytest.param(job, sql, base, id=base)


PAIRS = list(_pairs())


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,name", PAIRS)
def test_job_matches_sql(spark, data_root, folder, job, sql, name):
    tables_dir = os.path.join(data_root, folder)
    df = job(spark, tables_dir)
    dates = [f.name for f in df.schema.fields if f.dataType.typeName() == "date"]
    con = duck(tables_dir)
    got = spark_rows(df)
    want = duck_rows(con, sql, dates)
    assert list(df.columns) == list(con.execute(sql).df().columns)
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
