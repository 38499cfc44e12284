"""Recommendations, subscription history and the outcomes of a load."""

import bisect
import datetime
import os

import pytest

from helpers import log, song
from playmart.jobs import listeners as jobs
from playmart.jobs.loads import plays_load
from playmart.plans.churn import listeners_by_week, predict_churn
from playmart.plans.recommend import recommend_songs

PLAYS = "user_id long, start_time timestamp_ntz, song string, artist string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommended_songs_are_new_and_often_played_later(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    logs = spark.read.parquet(os.path.join(tables, "log_records.parquet")).where(
        "page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND trim(userId) RLIKE '^[0-9]{1,9}$'"
    )
    split = int(jobs.LAST_WEEK.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    heard, later, popularity, lines = {}, {}, {}, set()
    for path, line, ts, user, *name in logs.select("file_path", "line_no", "ts", "userId", "song", "artist").collect():
        side = heard if ts < split else later
        side.setdefault(int(user), set()).add(tuple(name))
        if ts < split and (path, line) not in lines:
            lines.add((path, line))
            popularity[tuple(name)] = popularity.get(tuple(name), 0) + 1
    given = {}
    for user, rank, song_name, artist, score in sorted(map(tuple, jobs.recommend_songs(spark, tables).collect())):
        given.setdefault(user, []).append((rank, (song_name, artist), score))
    assert given.keys() == heard.keys()
    ranked = sorted(popularity, key=popularity.get, reverse=True)
    hits = floor = 0
    for user, rows in given.items():
        names = {name for _, name, _ in rows}
        assert [r[0] for r in rows] == [*range(1, 11)] and len(names) == 10
        assert not names & heard[user] and names <= popularity.keys()
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        hits += bool(names & later.get(user, set()))
        new = [x for x in ranked if x not in heard[user]]
        floor += bool({*new[:10]} & later.get(user, set()))
    assert hits >= 0.8 * floor > 0


def test_listeners_without_company_get_what_is_left(spark):
    at = datetime.datetime(2024, 1, 1)
    plays = [(1, at, f"s{i}", "a") for i in range(30)] + [(2, at, "s1", "a"), (2, at, "s1", "a"), (3, at, "alone", "b")]
    got = {}
    for user, rank, name, artist, score in recommend_songs(spark.createDataFrame(plays, PLAYS)).collect():
        got.setdefault(user, {})[rank] = name
    assert got[1] == {1: "alone"}, "only one song is left"
    assert sorted(got[2]) == sorted(got[3]) == [*range(1, 11)] and "s1" not in got[2].values() and got[3][1] == "s1"
    assert recommend_songs(spark.createDataFrame([], PLAYS)).count() == 0


def right_pairs(scores, left):
    """The share of pairs of one who left and one who stayed in which the first
    has the higher score; equal scores are half right."""
    gone, stayed = ([scores[u] for u in scores if (u in left) == side] for side in (True, False))
    stayed.sort()
    return sum(bisect.bisect_left(stayed, x) + bisect.bisect_right(stayed, x) for x in gone) / (2 * len(gone) * len(stayed))


@pytest.mark.parametrize("weeks_earlier", [0, 1])
def test_churn_ranks_listeners_and_meets_the_share_who_left(spark, data_root, weeks_earlier):
    tables = os.path.join(data_root, "sf0.1")
    until = jobs.LAST_WEEK - datetime.timedelta(weeks=weeks_earlier)
    logs = spark.read.parquet(os.path.join(tables, "log_records.parquet")).where(
        "page = 'NextSong' AND ts IS NOT NULL AND trim(userId) RLIKE '^[0-9]{1,9}$'"
    )
    split = int(until.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    plays, stayed = {}, set()
    for _, _, ts, user in logs.select("file_path", "line_no", "ts", "userId").distinct().collect():
        if ts < split:
            plays[int(user)] = plays.get(int(user), 0) + 1
        elif ts < split + 7 * 86_400_000:
            stayed.add(int(user))
    churn = dict(map(tuple, jobs.predict_churn(spark, tables, until).collect()))
    left = plays.keys() - stayed
    assert churn.keys() == plays.keys() and all(0 <= x <= 1 for x in churn.values()) and len(left) > 100
    assert right_pairs(churn, left) >= right_pairs({u: -n for u, n in plays.items()}, left) - 0.02
    assert abs(sum(churn.values()) / len(churn) - len(left) / len(churn)) < 0.05


def test_churn_with_little_to_learn_from(spark):
    until, day = datetime.datetime(2024, 2, 5), datetime.timedelta(days=1)
    schema = "user_id long, start_time timestamp_ntz"
    of = lambda rows: dict(map(tuple, predict_churn(spark.createDataFrame(rows, schema), until).collect()))
    assert of([]) == {} and of([(1, until), (2, until + day)]) == {}
    assert of([(1, until - day), (2, until - 2 * day), (1, until)]) == {1: 0.5, 2: 0.5}
    everyone_stays = of([(1, until - i * day) for i in range(1, 40)])
    assert everyone_stays.keys() == {1} and everyone_stays[1] < 0.01


def test_churn_is_a_column_without_the_model(spark):
    until, day = datetime.datetime(2024, 2, 5), datetime.timedelta(days=1)
    plays = [(user, until - i * user * day) for user in (1, 2, 9) for i in range(1, 5)]
    churn = predict_churn(spark.createDataFrame(plays, "user_id long, start_time timestamp_ntz"), until)
    assert "UDF" not in churn._jdf.queryExecution().optimizedPlan().toString()
    assert churn.count() == 3


def test_past_weeks_end_where_the_next_begins(spark):
    until = datetime.datetime(2024, 2, 5)
    moment = datetime.timedelta(milliseconds=1)
    week = datetime.timedelta(days=7)
    plays = [(1, until - 2 * week), (1, until - week), (2, until - week - moment), (3, until - moment)]
    got = listeners_by_week(spark.createDataFrame(plays, "user_id long, start_time timestamp_ntz"), until, 1)
    assert {(r.user_id, r.week): r.left for r in got.collect()} == {
        (1, 0): None, (2, 0): None, (3, 0): None, (1, 1): 0.0, (2, 1): 1.0,
    }


def test_reconciled_lines_add_up_to_what_the_load_adds(spark, tables_dir):
    rows = jobs.reconcile_load(spark, tables_dir).collect()
    assert all(r.lines == sum(r[2:]) for r in rows)
    added = {r.table_name: r.added for r in plays_load(spark, tables_dir).collect()}
    assert sum(r.loaded for r in rows) == added["songplays"] > 0


def test_returning_listeners_count_again(spark, tables_dir):
    rows = jobs.weekly_retention(spark, tables_dir).collect()
    assert all(r.users == r.cohort_users for r in rows if r.weeks_later == 0)
    assert all(r.users <= r.cohort_users and r.cohort_week.weekday() == 0 for r in rows)
