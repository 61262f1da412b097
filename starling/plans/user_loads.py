"""Loading user rows into the users table with each load mode.

The users table as of a cutoff date (the target) is built from plays in
log files dated before the cutoff; the batch is one user row per play in
files dated on or after it.  A play's file is the earliest file it was
delivered in.  Each job publishes the target as one version of a table,
computes the load from that version and the batch, publishes the result
as the next version, and returns it: the old version stays readable until
the new one is complete.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.columns import digits_to_long, epoch_millis_ntz, file_date_of, is_digits
from starling.operators import loads
from starling.plans.star import PLAY_PAGE, distinct_events, latest_user_rows
from starling.session import scratch_path
from starling.sinks import tables
from starling.sources.raw import read_raw

DEFAULT_CUTOFF = _dt.date(2022, 12, 1)
USER_ROW = ["user_id", "first_name", "last_name", "gender", "level", "last_ts"]


def dated_user_plays(log: DataFrame) -> DataFrame:
    """Distinct plays of identified users with the date of the earliest file they came in."""
    ev = distinct_events(log)
    return (ev.filter((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & is_digits("userId"))
            .withColumn("user_id", digits_to_long("userId"))
            .withColumn("_file_date", file_date_of("log_file")))


def users_before(plays: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The users table from dated plays in files dated before ``cutoff``, with ``last_ts``."""
    plays = plays.filter(F.col("_file_date") < F.lit(cutoff))
    latest = latest_user_rows(plays, extra=["ts"])
    return latest.select("user_id", F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level",
                         epoch_millis_ntz("ts").alias("last_ts"))


def user_batch(plays: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One user row per dated play in files dated on or after ``cutoff``.

    ``_session`` and ``_item`` carry the play's position for tie-breaks.
    """
    plays = plays.filter(F.col("_file_date") >= F.lit(cutoff))
    return plays.select("user_id", F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level",
                        epoch_millis_ntz("ts").alias("last_ts"),
                        F.col("sessionId").alias("_session"),
                        F.col("itemInSession").alias("_item"))


def apply_user_load(mode: str, target: DataFrame, batch: DataFrame) -> DataFrame:
    """The users-table rules of each mode (key user_id, order by last_ts, session, item)."""
    order = ["last_ts", "_session", "_item"]
    if mode in ("append", "replace"):
        return loads.load(mode, target, batch)
    if mode == "delete_insert":
        return loads.load(mode, target, batch, key="user_id")
    if mode == "insert_ignore":
        return loads.load(mode, target, batch, key="user_id", order=order)
    if mode == "upsert_columns":
        return loads.load(mode, target, batch, key="user_id", update=["level", "last_ts"],
                          newer="last_ts", order=order)
    if mode == "last_write_wins":
        return loads.load(mode, target, batch, key="user_id", newer="last_ts",
                          order=["_session", "_item"])
    return loads.load(mode, target, batch, key="user_id")


def run_user_load(spark: SparkSession, root: str, mode: str, cutoff: _dt.date = DEFAULT_CUTOFF,
                  table: str | None = None) -> DataFrame:
    """Publish the target, load the batch with ``mode``, publish and return the result."""
    # The log is de-duplicated once; target and batch both read that copy.
    plays = dated_user_plays(read_raw(spark, root, "activity_log")).checkpoint(eager=True)
    table = table or scratch_path(spark, "users")
    if tables.current_path(spark, table) is None:
        tables.publish(users_before(plays, cutoff), table)
    target = tables.read_current(spark, table)
    result = apply_user_load(mode, target, user_batch(plays, cutoff))
    tables.publish(result.select(*USER_ROW), table)
    return tables.read_current(spark, table)


def load_append(spark: SparkSession, root: str) -> DataFrame:
    return run_user_load(spark, root, "append")


def load_replace(spark: SparkSession, root: str) -> DataFrame:
    return run_user_load(spark, root, "replace")


def load_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    return run_user_load(spark, root, "delete_insert")


def load_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    return run_user_load(spark, root, "insert_ignore")


def load_upsert_columns(spark: SparkSession, root: str) -> DataFrame:
    return run_user_load(spark, root, "upsert_columns")


def load_last_write_wins(spark: SparkSession, root: str) -> DataFrame:
    return run_user_load(spark, root, "last_write_wins")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), cutoff 2022-12-01
# --------------------------------------------------------------------------

_LOAD_CTES = r"""
ev AS (SELECT * EXCLUDE (log_file), min(log_file) AS log_file FROM activity_log GROUP BY ALL),
p AS (SELECT *, TRY_CAST(userId AS BIGINT) AS user_id,
             TRY_CAST(strptime(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS fdate
      FROM ev WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')),
target AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level, epoch_ms(ts) AS last_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
          sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
          lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
        FROM p WHERE fdate < DATE '2022-12-01') WHERE rn = 1),
batch AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
         epoch_ms(ts) AS last_ts, sessionId AS s, itemInSession AS i
  FROM p WHERE fdate >= DATE '2022-12-01')
"""
_COLS = "user_id, first_name, last_name, gender, level, last_ts"

LOAD_APPEND_SQL = f"WITH {_LOAD_CTES} SELECT * FROM target UNION ALL SELECT {_COLS} FROM batch"
LOAD_REPLACE_SQL = f"WITH {_LOAD_CTES} SELECT {_COLS} FROM batch"
LOAD_DELETE_INSERT_SQL = f"""WITH {_LOAD_CTES}
SELECT * FROM target WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL SELECT {_COLS} FROM batch"""
LOAD_INSERT_IGNORE_SQL = f"""WITH {_LOAD_CTES}
SELECT * FROM target UNION ALL
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_ts NULLS FIRST, s NULLS FIRST,
    i NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST,
    level NULLS FIRST) AS rn
  FROM batch WHERE user_id NOT IN (SELECT user_id FROM target)) WHERE rn = 1"""
LOAD_UPSERT_COLUMNS_SQL = f"""WITH {_LOAD_CTES},
newest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC NULLS LAST,
    s DESC NULLS LAST, i DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    gender DESC NULLS LAST, level DESC NULLS LAST) AS rn FROM batch) WHERE rn = 1)
SELECT coalesce(t.user_id, n.user_id) AS user_id,
       CASE WHEN t.user_id IS NULL THEN n.first_name ELSE t.first_name END AS first_name,
       CASE WHEN t.user_id IS NULL THEN n.last_name ELSE t.last_name END AS last_name,
       CASE WHEN t.user_id IS NULL THEN n.gender ELSE t.gender END AS gender,
       CASE WHEN t.user_id IS NULL THEN n.level WHEN n.user_id IS NULL THEN t.level
            WHEN n.last_ts > t.last_ts THEN n.level ELSE t.level END AS level,
       CASE WHEN t.user_id IS NULL THEN n.last_ts WHEN n.user_id IS NULL THEN t.last_ts
            WHEN n.last_ts > t.last_ts THEN n.last_ts ELSE t.last_ts END AS last_ts
FROM target t FULL OUTER JOIN newest n ON t.user_id = n.user_id"""
LOAD_LAST_WRITE_WINS_SQL = f"""WITH {_LOAD_CTES},
both_rows AS (SELECT {_COLS}, 0 AS src, NULL::BIGINT AS s, NULL::INTEGER AS i FROM target
              UNION ALL SELECT {_COLS}, 1, s, i FROM batch)
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC NULLS LAST, src DESC,
    s DESC NULLS LAST, i DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    gender DESC NULLS LAST, level DESC NULLS LAST) AS rn FROM both_rows) WHERE rn = 1"""
