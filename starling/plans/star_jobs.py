"""Whole star-schema jobs: staging, building, checking, publishing, maintenance."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.columns import digits_to_long
from starling.operators import quality as Q
from starling.operators.loads import delete_by_keys as _delete_by_keys
from starling.operators.ordered import dense_sequence
from starling.plans import star
from starling.plans.star_warehouse import StarWarehouse
from starling.schemas import ACTIVITY_LOG, SONGPLAY_COLUMNS
from starling.session import path_join, scratch_path
from starling.sinks import fs, tables
from starling.sources.raw import read_raw

CANCELLED_PAGE = "Cancellation Confirmation"


def _metrics(spark: SparkSession, folder: str, values: dict) -> None:
    fs.write_text(spark, path_join(folder, "_metrics.json"), json.dumps(values, default=str))


def _stage_events(spark: SparkSession, raw_events: DataFrame, out: str) -> DataFrame:
    """Write typed events and the quarantine from distinct raw events; report counts."""
    typed, quarantine = star.stage_distinct_events(raw_events)
    tables.publish(typed, path_join(out, "events"))
    tables.publish(quarantine, path_join(out, "quarantine"))
    staged = tables.read_current(spark, path_join(out, "events"))
    held = tables.read_current(spark, path_join(out, "quarantine"))
    _metrics(spark, out, {"staged_events": staged.count(), "quarantined_events": held.count()})
    return staged


def stage_activity_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land typed, de-duplicated events and a quarantine of events without a timestamp.

    The log is de-duplicated once into a raw-schema table; the typed table
    and the quarantine are narrow projections of it.
    """
    out = out or scratch_path(spark, "staging_events")
    tables.publish(star.distinct_events(read_raw(spark, root, "activity_log")),
                   path_join(out, "raw_events"))
    raw_events = tables.read_current(spark, path_join(out, "raw_events"), ACTIVITY_LOG)
    return _stage_events(spark, raw_events, out)


def stage_song_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land one typed row per track file, with counts of rows read and repeated listings."""
    out = out or scratch_path(spark, "staging_songs")
    catalog = read_raw(spark, root, "song_catalog")
    tables.publish(star.stage_catalog(catalog), path_join(out, "songs"))
    staged = tables.read_current(spark, path_join(out, "songs"))
    read = catalog.count()
    files = staged.count()
    _metrics(spark, out, {"rows_read": read, "track_files": files, "repeated_listings": read - files})
    return staged


def star_tables_from_plays(play_rows: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five star tables from distinct plays (raw schema) and the catalog."""
    return {
        "songplays": star.fact_from_plays(play_rows, catalog).select(*SONGPLAY_COLUMNS),
        "users": star.users_from_plays(play_rows),
        "songs": star.dim_songs(catalog),
        "artists": star.dim_artists(catalog),
        "time": star.time_from_plays(play_rows),
    }


def build_star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage both inputs, build the five tables, check all of them, switch to them at once, report counts.

    The log is scanned and de-duplicated once, into a staging table every star
    table is built from. If a key is repeated or missing, or a table is empty,
    the job fails and all tables stay as they were. A rerun replaces them, so
    nothing is appended twice. ``out`` is a :class:`StarWarehouse`, which month
    reloads and streams can continue.
    """
    out = out or scratch_path(spark, "star")
    staging = path_join(out, "staging")
    tables.publish(star.distinct_events(read_raw(spark, root, "activity_log")),
                   path_join(staging, "raw_events"))
    raw_events = tables.read_current(spark, path_join(staging, "raw_events"), ACTIVITY_LOG)
    _stage_events(spark, raw_events, staging)
    warehouse = StarWarehouse(spark, out)
    warehouse.build(raw_events, stage_song_catalog(spark, root, staging), distinct=True)
    built = warehouse.tables()
    match = built["songplays"].agg(
        F.count_if(F.col("song_id").isNotNull()).alias("matched"),
        F.count_if(F.col("song_id").isNull()).alias("unmatched")).first()
    _metrics(spark, out, {"matched_plays": match["matched"], "unmatched_plays": match["unmatched"]})
    return Q.row_counts(built)


def quality_gate_star(spark: SparkSession, root: str, raise_on_failure: bool = True,
                      warehouse: str | None = None) -> DataFrame:
    """Run the star schema's default checks, report all, then fail if any failed.

    With ``warehouse`` (the ``out`` folder of :func:`build_star_schema`) the
    published tables are checked; otherwise the tables are built from ``root``.
    """
    log, catalog = read_raw(spark, root, "activity_log"), read_raw(spark, root, "song_catalog")
    if warehouse:
        t = StarWarehouse(spark, warehouse).tables()
    else:
        t = star_tables_from_plays(star.shared_plays(log), catalog)
    def count(df):
        return df.agg(F.count(F.lit(1)))
    checks = [
        Q.Check("songs_rows", count(t["songs"]), count(catalog.select("song_id").distinct())),
        Q.Check("artists_rows", count(t["artists"]), count(catalog.select("artist_id").distinct())),
        Q.Check("users_null_keys", t["users"].agg(F.count_if(F.col("user_id").isNull())), 0),
        Q.Check("songplays_repeated_keys",
                t["songplays"].groupBy("songplay_id").count().filter("count > 1")
                .agg(F.count(F.lit(1))), 0),
        Q.Check("time_rows", count(t["time"]),
                count(t["songplays"].select("start_time").distinct())),
    ]
    return Q.run_suite(spark, checks, raise_on_failure)


def delete_cancelled_users(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Remove users with a cancellation from the users table, rewriting it as a new version."""
    log = read_raw(spark, root, "activity_log")
    table = table or scratch_path(spark, "users")
    if tables.current_path(spark, table) is None:
        tables.publish(star.dim_users(log), table)
    target = tables.read_current(spark, table)
    keys = (log.filter(F.col("page") == CANCELLED_PAGE)
            .select(digits_to_long("userId").alias("user_id")).filter("user_id IS NOT NULL"))
    # rebalance lets AQE write right-sized files: the rewrite is compact.
    tables.publish(_delete_by_keys(target, keys, "user_id").hint("rebalance"), table)
    return tables.read_current(spark, table)


def number_songplays(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """A dense 1..n sequence over the fact in (start_time, session, user, id) order."""
    fact = star.fact_songplays(read_raw(spark, root, "activity_log"),
                               read_raw(spark, root, "song_catalog"))
    order = [F.col("start_time").asc(), F.col("session_id").asc(),
             F.col("user_id").asc_nulls_first(), F.col("songplay_id").asc()]
    return dense_sequence(fact.select("songplay_id", "start_time", "session_id", "user_id"), order,
                          "songplay_seq", offset).select("songplay_id", "songplay_seq")


def reload_month_partition(spark: SparkSession, root: str, year: int = 2022, month: int = 11,
                           warehouse: str | None = None) -> DataFrame:
    """Restage one month's log files and replace only that month's plays in a star warehouse.

    The input is narrowed to the run month's folder (``log_data/yyyy/mm/``), a
    prefix that lets the Parquet scan skip other months' row groups. The new
    plays are written beside the old ones, which readers keep until
    all tables are checked and switched. A month without plays becomes empty.
    """
    stars = StarWarehouse(spark, warehouse or scratch_path(spark, "star"))
    stars.add_songs(read_raw(spark, root, "song_catalog"))
    log = read_raw(spark, root, "activity_log")
    stars.reload_month(log.filter(F.col("log_file").startswith(f"log_data/{year:04d}/{month:02d}/")), year, month)
    return stars.tables()["songplays"].filter((F.col("year") == year) & (F.col("month") == month))


def compact_partitioned(spark: SparkSession, src: str, dst: str, partition_by: list[str],
                        sort_by: str, target_file_bytes: int = 128 * 1024 * 1024,
                        schema=None) -> DataFrame:
    """Rewrite a partitioned Parquet table into right-sized files sorted by ``sort_by``.

    Each partition gets ``ceil(bytes / target_file_bytes)`` slices of about
    equally many rows, cut at quantiles of ``sort_by``, so a busy day is spread
    over several files. Each slice is one task and one file with a range of its
    own. Partition sizes come from file metadata, not a scan. The copy is
    published as a new version only after its row count equals the source's.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(src)
    sizes, total = [], 0
    for values, folder in fs.partition_folders(spark, src, partition_by):
        files = max(1, math.ceil(fs.content_bytes(spark, folder) / target_file_bytes))
        sizes.append((*values, files, total))
        total += files
    steps = 4 * max((files for *_, files, _ in sizes), default=1)
    key_types = {f.name: f.dataType for f in df.schema.fields}
    plan = spark.createDataFrame(sizes, ", ".join([f"{c} string" for c in partition_by] + ["_files int", "_first int"])).select(
        *[F.col(c).cast(key_types[c]).alias(c) for c in partition_by], "_files", "_first")
    quantiles = df.groupBy(*partition_by).agg(
        F.percentile_approx(sort_by, [k / steps for k in range(1, steps)], max(10_000, 20 * steps)).alias("_at"))
    # The last value of every slice but the last one; one row for each partition.
    cuts = quantiles.join(plan, partition_by).select(*partition_by, "_first", F.transform(
        F.filter(F.sequence(F.lit(1), "_files"), lambda k: k < F.col("_files")),
        lambda k: F.element_at("_at", F.floor(k * steps / F.col("_files")).cast("int"))).alias("_cuts"))
    # A row's slice is the number of cuts before it, found by halving. Rows are shuffled with that number alone, not the cuts.
    jumps = [1 << k for k in reversed(range(max((files for *_, files, _ in sizes), default=1).bit_length()))]
    before = F.reduce(F.array(*[F.lit(j) for j in jumps]), F.lit(0), lambda at, jump: F.when(
        F.get("_cuts", at + jump - 1) < F.col(sort_by), at + jump).otherwise(at))
    body = (df.join(cuts, partition_by).select(*df.columns, (F.col("_first") + before).alias("_slice"))
            .repartitionById(max(1, total), "_slice").sortWithinPartitions(*partition_by, sort_by))
    source_rows = df.count()
    tables.publish(body.select(*df.columns), dst, partition_by=partition_by,
                   expected_rows=source_rows)
    return tables.read_current(spark, dst, schema).select(*df.columns)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_W = f"WITH {star.STAR_CTES_SQL}"

BUILD_STAR_SCHEMA_SQL = _W + """,
t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM activity_log
      WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT 'songplays' AS table_name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'users', (SELECT count(*) FROM dim_users)
UNION ALL SELECT 'songs', (SELECT count(*) FROM dim_songs)
UNION ALL SELECT 'artists', (SELECT count(*) FROM dim_artists)
UNION ALL SELECT 'time', (SELECT count(*) FROM t)
"""

QUALITY_GATE_STAR_SQL = _W + """,
r AS (
  SELECT 'songs_rows' AS check_name, (SELECT count(*) FROM dim_songs) AS observed,
         (SELECT count(DISTINCT song_id) FROM song_catalog) AS expected
  UNION ALL SELECT 'artists_rows', (SELECT count(*) FROM dim_artists),
         (SELECT count(DISTINCT artist_id) FROM song_catalog)
  UNION ALL SELECT 'users_null_keys', (SELECT count(*) FROM dim_users WHERE user_id IS NULL), 0
  UNION ALL SELECT 'songplays_repeated_keys',
         (SELECT count(*) FROM (SELECT songplay_id FROM fact GROUP BY 1 HAVING count(*) > 1)), 0
  UNION ALL SELECT 'time_rows', (SELECT count(DISTINCT epoch_ms(ts)) FROM activity_log
                                 WHERE page = 'NextSong' AND ts IS NOT NULL),
         (SELECT count(DISTINCT start_time) FROM fact))
SELECT check_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       observed = expected AS passed FROM r
"""

DELETE_BY_KEYS_SQL = _W + """
SELECT * FROM dim_users WHERE user_id NOT IN (
  SELECT TRY_CAST(userId AS BIGINT) FROM activity_log
  WHERE page = 'Cancellation Confirmation' AND regexp_full_match(userId, '[0-9]+'))
"""

NUMBER_SONGPLAYS_SQL = _W + """
SELECT songplay_id, row_number() OVER (ORDER BY start_time, session_id, user_id NULLS FIRST,
                                       songplay_id) AS songplay_seq
FROM fact
"""

RELOAD_MONTH_PARTITION_SQL = f"""
WITH {star.STAR_CTES_SQL.replace(
    "FROM activity_log\n  WHERE page = 'NextSong'",
    "FROM activity_log\n  WHERE strpos(log_file, 'log_data/2022/11/') > 0 AND page = 'NextSong'")}
SELECT * FROM fact WHERE year = 2022 AND month = 11
"""
