"""Build small raw tables for tests from a few hand-written rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from starling.schemas import RAW_TABLES


def land(spark: SparkSession, root: str, table: str, rows: list[dict]) -> str:
    """Write ``rows`` (missing fields NULL) as the raw table ``table`` under ``root``."""
    schema = RAW_TABLES[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    path = os.path.join(root, f"{table}.parquet")
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def ms(y, mo, d, h=0, mi=0, s=0, milli=0) -> int:
    """Epoch milliseconds of a UTC wall-clock time."""
    seconds = int((dt.datetime(y, mo, d, h, mi, s) - dt.datetime(1970, 1, 1)).total_seconds())
    return seconds * 1000 + milli


def play(user, ts, session=1, item=0, level="free", song="S", artist="A", length=200.0,
         log_file="log_data/2022/11/2022-11-01-events.json", **extra) -> dict:
    """A made-up play event with the log's field names."""
    row = {"log_file": log_file, "artist": artist, "auth": "Logged In", "firstName": f"F{user}",
           "gender": "F", "itemInSession": item, "lastName": f"L{user}", "length": length,
           "level": level, "location": "Town, ST", "method": "PUT", "page": "NextSong",
           "registration": 1.5e12, "sessionId": session, "song": song, "status": 200, "ts": ts,
           "userAgent": "agent", "userId": str(user)}
    row.update(extra)
    return row


def song(song_id, title="S", artist_name="A", duration=200.0, artist_id="AR1",
         track_file=None, **extra) -> dict:
    row = {"song_id": song_id, "num_songs": 1, "artist_id": artist_id, "artist_latitude": None,
           "artist_longitude": None, "artist_location": "", "artist_name": artist_name,
           "title": title, "duration": duration, "year": 0,
           "track_file": track_file or f"song_data/{song_id}.json"}
    row.update(extra)
    return row


def columns_into(df, node: str) -> list[dict[str, str]]:
    """Column names and types that enter each operator of the optimized plan whose name starts with ``node``."""
    found, todo = [], [df._jdf.queryExecution().optimizedPlan()]
    while todo:
        plan = todo.pop()
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName().startswith(node):
            out = children[0].output()
            found.append({out.apply(i).name(): out.apply(i).dataType().typeName() for i in range(out.size())})
        todo += children
    return found
