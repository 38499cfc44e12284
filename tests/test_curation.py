"""Near misses of the catalog and later repairs, against plain versions."""

import os

import pytest

from helpers import log, song, spark_rows, sort_key
from playmart.jobs.curation import suggest_catalog_matches
from playmart.jobs.loads import load_artists, load_songs
from playmart.plans.curation import backfill_songplays, merge_duplicate_songs, recordings_by_name, suggest_matches

CATALOG = "song_id string, title string, artist_id string, year int, duration double, name string"


def read_right(text):
    try:
        return text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return text


def plain_suggestions(plays, catalog):
    loose = lambda x: x.strip(" ").lower()
    lines, exact, by_name = {}, {(s[1], s[5], s[4]) for s in catalog}, {}
    for path, line, *triple in plays:
        if None not in triple:
            lines.setdefault(tuple(triple), set()).add((path, line))
    for s in catalog:
        if None not in (s[1], s[5], s[4]):
            by_name.setdefault((loose(s[1]), loose(s[5])), []).append(s)
    out = []
    for triple, seen in lines.items():
        near = [
            (round(abs(s[4] - triple[2]), 5), s[0], s[2])
            for s in by_name.get((loose(read_right(triple[0])), loose(read_right(triple[1]))), [])
        ]
        near = [x for x in near if x[0] <= 0.01]
        if triple not in exact and near:
            out.append((*triple, len(seen), *min(near)[1:]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_match_every_pair_compared(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    names = {r.artist_id: r.name for r in load_artists(spark, tables).collect()}
    songs = load_songs(spark, tables).select("song_id", "title", "artist_id", "year", "duration").collect()
    catalog = [(*s, names[s.artist_id]) for s in songs if s.artist_id in names]
    logs = spark.read.parquet(os.path.join(tables, "log_records.parquet")).where("page = 'NextSong'")
    plays = [tuple(r) for r in logs.select("file_path", "line_no", "song", "artist", "length").collect()]
    expected = plain_suggestions(plays, catalog)
    got = spark_rows(suggest_catalog_matches(spark, tables))
    rounded = [(*r[:2], round(r[2], 6), *r[3:]) for r in expected]
    assert len(got) > 20 and sorted(got, key=sort_key) == sorted(rounded, key=sort_key)


def test_suggestions_on_names_that_nearly_agree(spark):
    # made-up songs; the misread ones are UTF-8 bytes taken for Latin-1
    catalog = [
        ("S1", "Café Noir", "A1", 0, 200.0, "Zoë"), ("S2", "café noir", "A2", 0, 200.02, "ZOË"),
        ("S3", "Ã© as it is", "A3", 0, 100.0, "X"), ("S4", "Long", "A4", 0, None, "X"), ("S5", None, "A5", 0, 1.0, "X"),
    ]
    misread = lambda x: x.encode().decode("latin-1")
    names = [
        ("Café Noir", "Zoë", 200.0), (misread("Café Noir"), misread("Zoë"), 200.009), (" CAFÉ NOIR ", "zoë", 200.01001),
        ("Café Noir", "Zoë", 200.0100049), ("Café Noir\t", "Zoë", 200.0), ("Café Noir", "Zoë", 199.98), ("Ã© as it is", "x", 100.0),
        ("Long", "X", float("nan")), ("Café Noir", "Zoë", float("inf")), ("日本", "Zoë", 200.0), (None, "X", 1.0), ("", "", 0.0),
    ]
    plays = [("f", i, *x) for i, x in enumerate(names)] + [("f", 1, *names[1]), ("g", 1, *names[1])]
    df = spark.createDataFrame(plays, "file_path string, line_no int, song string, artist string, length double")
    got = spark_rows(suggest_matches(df, spark.createDataFrame(catalog, CATALOG)))
    expected = plain_suggestions([p for p in plays if p[4] < 1e9], catalog)
    assert len(expected) == 3 and sorted(got) == sorted((*r[:2], round(r[2], 6), *r[3:]) for r in expected)


def test_names_of_several_recordings_are_left_open(spark):
    songs = [
        ("S2", "One", "A1", 0, 10.0, "X"), ("S1", "One", "A2", 0, 10.0, "X"), ("S3", "Two", "A1", 0, 10.0, "X"),
        ("S4", "Two", "A1", 0, 11.0, "X"), ("S5", "Three", "A1", 0, None, "X"), ("S6", "Three", "A1", 0, 9.0, "X"),
    ]
    got = recordings_by_name(spark.createDataFrame(songs, CATALOG)).collect()
    assert [tuple(r) for r in got] == [("One", "X", "S1", "A2")]
