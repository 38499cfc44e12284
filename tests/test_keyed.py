"""Keyed writes against a sequential model: applying the batch row by row to
a dict, as ``INSERT ... ON CONFLICT`` does, gives the same table."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playmart.operators.keyed import first_per_key, insert_if_absent, insert_in_key_order, last_per_key, upsert_columns

KEYS = st.integers(min_value=0, max_value=5)
VALUES = st.one_of(st.none(), st.sampled_from(["free", "paid", "", "NaN"]))
BATCH = st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=25)
TARGET = st.dictionaries(KEYS, st.tuples(VALUES, VALUES), max_size=4)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, target, batch, partitions):
    t = spark.createDataFrame([(k, a, b) for k, (a, b) in target.items()], "k int, name string, level string")
    rows = [(f"f{i // 4}", i % 4 + 1, k, a, b) for i, (k, a, b) in enumerate(batch)]
    b = spark.createDataFrame(rows, "file_path string, line_no int, k int, name string, level string")
    return t, b.repartition(partitions)


@SETTINGS
@given(target=TARGET, batch=BATCH, partitions=st.integers(min_value=1, max_value=5))
def test_insert_if_absent_matches_the_model(spark, target, batch, partitions):
    model = dict(target)
    for k, a, b in batch:
        model.setdefault(k, (a, b))
    t, b = frames(spark, target, batch, partitions)
    new = insert_if_absent(t, b, ["k"], ["file_path", "line_no"], ["name", "level"])
    got = {r["k"]: (r["name"], r["level"]) for r in t.unionByName(new).collect()}
    assert got == model
    again = insert_if_absent(t.unionByName(new), b, ["k"], ["file_path", "line_no"], ["name", "level"])
    assert again.count() == 0


@SETTINGS
@given(target=TARGET, batch=BATCH, partitions=st.integers(min_value=1, max_value=5))
def test_upsert_columns_matches_the_model(spark, target, batch, partitions):
    model = dict(target)
    for k, a, b in batch:
        model[k] = (model[k][0], b) if k in model else (a, b)
    t, b = frames(spark, target, batch, partitions)
    result = upsert_columns(t, b, ["k"], ["file_path", "line_no"], ["level"])
    rows = result.collect()
    assert {r["k"]: (r["name"], r["level"]) for r in rows} == model
    changes = {r["k"]: r["_change"] for r in rows}
    for k in model:
        if k not in target:
            assert changes[k] == "added"
        elif model[k] != target[k]:
            assert changes[k] == "changed"
        else:
            assert changes[k] is None
    replay = upsert_columns(result.drop("_change"), b, ["k"], ["file_path", "line_no"], ["level"])
    assert replay.where("_change IS NOT NULL").count() == 0


def test_first_and_last_keep_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, None), ("a", 2, 1, "x"), ("b", 1, 1, "y"), ("b", 1, 2, None), ("c", 9, 3, "z"), ("c", 10, 3, None)],
        "file_path string, line_no int, k int, v string",
    )
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["file_path", "line_no"], ["v"]).collect()}
    last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], ["file_path", "line_no"], ["v"]).collect()}
    assert first == {1: None, 2: None, 3: "z"}
    assert last == {1: "y", 2: None, 3: None}


def test_a_hot_key_is_one_row(spark):
    rows = [("f", i, 7 if i % 3 else i, str(i)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, k int, v string").repartition(8)
    firsts = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["file_path", "line_no"], ["v"]).collect()}
    assert firsts[7] == "1"
    assert len(firsts) == 1 + len([i for i in range(1, 3001) if i % 3 == 0])


@SETTINGS
@given(target=TARGET, batch=BATCH, partitions=st.integers(min_value=1, max_value=5))
def test_insert_in_key_order_adds_the_same_rows(spark, target, batch, partitions):
    t, b = frames(spark, target, batch, partitions)
    given = (t, b, ["k"], ["file_path", "line_no"], ["name", "level"])
    in_order = insert_in_key_order(*given)
    assert sorted(in_order.collect()) == sorted(insert_if_absent(*given).select(in_order.columns).collect())


def test_insert_in_key_order_moves_rows_once(spark):
    t, b = frames(spark, {1: ("a", "free")}, [(i, "b", "paid") for i in range(50)], 4)
    rows = insert_in_key_order(t, b, ["k"], ["file_path", "line_no"], ["name", "level"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and plan.count("Exchange rangepartitioning") == 1  # the other deals out the test's rows
