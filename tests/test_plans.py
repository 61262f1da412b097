"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from starling.plans import checks, music_jobs, serving, star, star_jobs, travel_jobs
from starling.sinks.files import write_bucketed
from starling.sources.raw import read_raw


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _fact_plan(spark, root):
    return star.fact_songplays(read_raw(spark, root, "activity_log"),
                               read_raw(spark, root, "song_catalog"))


@pytest.mark.parametrize("job", [
    _fact_plan, music_jobs.top_songs, music_jobs.top_artists,
    music_jobs.level_change_events, music_jobs.user_activity_summary, music_jobs.session_stats,
    travel_jobs.decode_arrivals, checks.check_references, checks.reconcile_counts,
], ids=lambda f: f.__name__)
def test_no_python_rows_or_cartesian_products(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job.__name__} plans {bad}"


def test_period_filter_reaches_the_scan(spark, small_root):
    plan = _plan(music_jobs.top_songs_in_year(spark, small_root, 2022))
    assert "GreaterThanOrEqual(ts,1640995200000)" in plan.split("PushedFilters")[1]


def test_month_reload_pushes_its_folder_into_the_scan(spark, small_root, tmp_root):
    from pyspark.sql import functions as F
    log = read_raw(spark, small_root, "activity_log").filter(
        F.col("log_file").contains("log_data/2022/11/"))
    assert "StringContains(log_file,log_data/2022/11/)" in _plan(log)


def test_checks_read_only_the_columns_they_need(spark, small_root):
    plan = _plan(checks.check_not_null(spark, small_root))
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    arrivals = [s for s in schemas if "i94mode" in s][0]
    assert sorted(f.split(":")[0] for f in arrivals.split(",")) == \
        ["biryear", "depdate", "gender", "i94addr", "i94mode"]


def test_previous_play_window_is_split_by_range_partition(spark, small_root):
    plan = _plan(music_jobs.level_change_events(spark, small_root))
    assert "Window [lag(level" in plan and "[_part" in plan.split("Window [lag(level")[1]


def test_keyed_picks_aggregate_before_the_shuffle(spark, small_root):
    plan = _plan(star.dim_users(read_raw(spark, small_root, "activity_log")))
    assert "partial_max" in plan


def test_lookup_filters_reach_the_clustered_table(spark, small_root):
    table = serving.run_plays_by_session(spark, small_root)
    plan = _plan(table.filter("session_id = 42 AND item_in_session = 3"))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(session_id,42)" in pushed and "EqualTo(item_in_session,3)" in pushed


def test_number_songplays_avoids_a_single_partition_window(spark, small_root):
    plan = _plan(star_jobs.number_songplays(spark, small_root))
    assert "SinglePartition" not in plan.split("Window")[0] or "Window" not in plan


def test_bucketed_tables_join_without_a_shuffle(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("bucketed_plays", "bucketed_users"):
            write_bucketed(spark.range(100).selectExpr("id % 10 AS user_id", f"id AS {name}"), name, ["user_id"], 4)
        joined = spark.table("bucketed_plays").join(spark.table("bucketed_users"), "user_id")
        assert "Exchange" not in _plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        for name in ("bucketed_plays", "bucketed_users"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
