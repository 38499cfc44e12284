"""Streams over log files that the test writes: the file-by-file load equals
the one-shot row load, also when stopped and restarted part way."""

import json
import os
import tempfile

from helpers import log, song
from playmart.sources.scratch import materialize, scratch_scope
from playmart.plans.star import stored_matches
from playmart.plans.staging import event_batch

DAY = 86_400_000
T0 = 1_702_900_000_000

# Made-up catalog and log rows for the test.
SONGS = [song("song_data/A/a.json"), song("song_data/B/b.json", song_id="SO2", artist_id="AR2", title="Two")]
LOGS = [
    log("log_data/d1.json", 1, T0, level="free"),
    log("log_data/d1.json", 2, T0, page="Home"),
    log("log_data/d1.json", 3, T0 + 5, user="11", song="Two"),
    log("log_data/d2.json", 1, T0 + DAY, level="paid"),
    log("log_data/d2.json", 2, T0 + 3600_000, user="12", level=None),  # a late line
    log("log_data/d3.json", 1, T0 + 2 * DAY, user="abc"),
    log("log_data/d3.json", 2, T0 + 2 * DAY + 1, user="11", level="paid"),
]


def write_log_files(root, rows, names):
    fields = [k for k in rows[0] if k not in ("file_path", "line_no")]
    for i, name in enumerate(sorted(names)):
        lines = [r for r in rows if r["file_path"] == name]
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for r in sorted(lines, key=lambda r: r["line_no"]):
                fh.write(json.dumps({k: r[k] for k in fields if r[k] is not None}) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def summary_of(df):
    return {r["table_name"]: (r["rows"], r["added"], r["changed"], r["matched"]) for r in df.collect()}


def test_scratch_scope_frees_only_what_it_made(spark):
    import os

    before = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        inner = materialize(spark.range(5), "freed")
        assert inner.count() == 5
        path = inner.inputFiles()[0].removeprefix("file://")
    assert before.count() == 3 and not os.path.exists(path)
