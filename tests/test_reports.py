"""Reports: NULL groups, ties at the cut, ordering, positions and estimates."""

from pyspark.sql import functions as F

from playmart.jobs import reports as report_jobs
from playmart.plans import reports
from playmart.sources.tables import read_table

FACT = (
    "start_time timestamp_ntz, user_id bigint, level string, song_id string, artist_id string, "
    "session_id int, location string, user_agent string, song string, artist string"
)


def fact(spark, rows):
    full = [(None, u, lvl, None, None, 1, loc, None, s, a) for u, lvl, loc, s, a in rows]
    return spark.createDataFrame(full, FACT)


def test_null_location_group_counts_zero_and_ties_break_by_key(spark):
    df = fact(spark, [(1, "free", None, None, None)] * 5 + [(1, "free", "B", None, None), (1, "free", "A", None, None)])
    got = [tuple(r) for r in reports.top_locations(df, k=2).collect()]
    assert got == [(1, "A"), (1, "B")]
    everything = {r["location"]: r["users"] for r in reports.top_locations(df, k=10).collect()}
    assert everything[None] == 0


def test_top_songs_groups_by_song_and_artist(spark):
    df = fact(spark, [(1, "free", "X", "Same", "One")] * 2 + [(1, "free", "X", "Same", "Two"), (1, "free", "X", None, None)])
    got = [tuple(r) for r in reports.top_songs(df).collect()]
    assert got == [("One", "Same", 2), ("Two", "Same", 1), (None, None, 0)]


def test_users_by_level_counts_a_user_under_each_level(spark):
    df = fact(spark, [(1, "free", None, None, None), (1, "paid", None, None, None), (2, None, None, None, None)])
    got = [tuple(r) for r in reports.users_by_level(df).collect()]
    assert got == [(1, "free"), (1, "paid"), (0, None)]


def test_positions_are_global_across_partitions(spark):
    rows = [(i, None if i % 10 == 0 else ("free" if i % 3 else "paid")) for i in range(1, 2001)]
    users = spark.createDataFrame(rows, "user_id bigint, level string").repartition(7)
    got = [tuple(r) for r in reports.sort_users_by_level(users).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[0]))
    assert got == [(i + 1, u, lvl) for i, (u, lvl) in enumerate(expected)]


def test_estimates_stay_within_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    fact_rows = read_table(spark, folder, "stored_songplays")
    exact = {
        r["level"]: r["n"]
        for r in fact_rows.where("level IS NOT NULL").groupBy("level").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    approx = {r["level"]: r["users"] for r in report_jobs.approx_users_by_level(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
    logs = read_table(spark, folder, "log_records")
    plays = logs.where("page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''")
    exact_days = {
        r["day"]: r["n"]
        # UTC day by integer arithmetic, independent of the session zone
        for r in plays.groupBy(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86_400_000).cast("int")).alias("day"))
        .agg(F.countDistinct("userId").alias("n"))
        .collect()
    }
    listeners = {r["day"]: r["listeners"] for r in report_jobs.approx_listeners_by_day(spark, folder).collect()}
    assert listeners.keys() == exact_days.keys()
    assert all(abs(listeners[d] - exact_days[d]) <= 0.03 * exact_days[d] for d in exact_days)
