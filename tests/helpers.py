"""Helpers shared by the tests: building raw records and comparing results."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

from playmart.schema import LOG_FIELDS, SONG_FIELDS
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SONG_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("line_no", IntegerType())] + SONG_FIELDS.fields
)
LOG_SCHEMA = StructType(
    [StructField("file_path", StringType()), StructField("line_no", IntegerType())] + LOG_FIELDS.fields
)


# Every name, title, place and id below is made up for the tests.


def song(file_path, line_no=1, **fields):
    """A song record; unspecified fields take ordinary values."""
    row = {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": None,
        "artist_longitude": None,
        "artist_location": "",
        "artist_name": "Artist One",
        "song_id": "SO1",
        "title": "Song One",
        "duration": 200.5,
        "year": 0,
    }
    row.update(fields)
    return {"file_path": file_path, "line_no": line_no, **row}


def log(file_path, line_no, ts, user="10", page="NextSong", **fields):
    """A log record; a play of 'Song One' by 'Artist One' unless told otherwise."""
    play = page == "NextSong"
    row = {
        "artist": "Artist One" if play else None,
        "auth": "Logged In",
        "firstName": "Ann",
        "gender": "F",
        "itemInSession": 0,
        "lastName": "Lee",
        "length": 200.5 if play else None,
        "level": "free",
        "location": "Town, ST",
        "method": "PUT",
        "page": page,
        "registration": 1.5e12,
        "sessionId": 7,
        "song": "Song One" if play else None,
        "status": 200,
        "ts": ts,
        "userAgent": '"Agent/1.0"',
        "userId": user,
    }
    row.update(fields)
    return {"file_path": file_path, "line_no": line_no, **row}


def songs_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in SONG_SCHEMA.fields) for r in rows], SONG_SCHEMA)


def logs_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LOG_SCHEMA.fields) for r in rows], LOG_SCHEMA)


def duck(tables_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, str) and pd.isna(x)) else _norm(x) for x in r))
    return out


def sort_key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def duck_rows(con, sql, date_columns=()) -> list[tuple]:
    pdf = con.execute(sql).df()
    for c in date_columns:
        pdf[c] = pd.to_datetime(pdf[c]).dt.date
    return rows_of(pdf)
