"""Event-time streaming reports: plays per hour, daily active users, gap sessions.

Each job de-duplicates events across batches with a watermark (rows equal
in every field but the delivery file count once), aggregates in event-time
windows, and appends each window to a Parquet sink exactly once, when the
watermark says no more rows can arrive for it.  Distinct users are counted
exactly by a two-step aggregation (per window and user, then per window),
which streaming supports as chained stateful operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.columns import digits_to_long, is_digits, row_key
from starling.plans.star import EVENT_KEY_FIELDS, PLAY_PAGE
from starling.streaming.log_stream import (DEFAULT_LATENESS, read_log_stream, run_available,
                                           utc_ntz, with_event_time)


def _distinct_events(stream: DataFrame) -> DataFrame:
    """Drop repeats of an event across batches, keeping 16-byte keys in state.

    The state holds the MD5 of the event's fields (not the fields), and
    event_time is part of the key so the watermark can expire old keys; rows
    without one would never expire and are passed over. Other filters come
    after this step: Spark moves an earlier one in front of the watermark, which
    would then not see the rows that drive it.
    """
    keyed = stream.filter(F.col("event_time").isNotNull()).withColumn("_event_key", F.unhex(row_key(EVENT_KEY_FIELDS)))
    return keyed.dropDuplicates(["_event_key", "event_time"]).drop("_event_key")


def plays_per_hour(stream: DataFrame) -> DataFrame:
    """(window_start, plays, users) per UTC hour holding plays."""
    plays = _distinct_events(stream).filter(F.col("page") == PLAY_PAGE)
    per_user = plays.groupBy(F.window("event_time", "1 hour").alias("w"), "userId") \
        .agg(F.count(F.lit(1)).alias("n"))
    hourly = per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("h")) \
        .agg(F.sum("n").alias("plays"), F.count("userId").alias("users"))
    return hourly.select(utc_ntz("h.start").alias("window_start"), "plays", "users")


def daily_active_users(stream: DataFrame) -> DataFrame:
    """(day, level, active_users, plays) per UTC day and level."""
    ev = _distinct_events(stream).filter(is_digits("userId"))
    per_user = ev.groupBy(F.window("event_time", "1 day").alias("w"), "level", "userId").agg(
        F.sum((F.col("page") == PLAY_PAGE).cast("long")).alias("n"))
    daily = per_user.groupBy(F.window(F.window_time("w"), "1 day").alias("d"), "level").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("plays"))
    return daily.select(F.to_date(utc_ntz("d.start")).alias("day"), "level", "active_users",
                        F.col("plays").cast("bigint").alias("plays"))


def gap_sessions(stream: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions per user, split where consecutive events are more than ``gap`` apart."""
    ev = (_distinct_events(stream).filter(is_digits("userId"))
          .withColumn("user_id", digits_to_long("userId")))
    sessions = ev.groupBy("user_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("page") == PLAY_PAGE).cast("long")).alias("plays"))
    return sessions.select("user_id", utc_ntz("_start").alias("session_start"),
                           utc_ntz("_end").alias("session_end"), "events",
                           F.col("plays").cast("bigint").alias("plays"))


REPORTS = {"plays_per_hour": plays_per_hour, "daily_active_users": daily_active_users,
           "gap_sessions": gap_sessions}


def run_report(spark: SparkSession, report: str, landing: str, out: str, checkpoint: str,
               max_files_per_trigger: int | None = None, lateness: str = DEFAULT_LATENESS,
               every: str | None = None):
    """Run one report over every file available now; return all finished windows.

    With ``every`` the report keeps running on that trigger and the running
    ``StreamingQuery`` is returned instead.
    """
    stream = with_event_time(read_log_stream(spark, landing, max_files_per_trigger), lateness)
    q = run_available(REPORTS[report](stream), checkpoint, path=out, every=every)
    return q if every else spark.read.parquet(out)
