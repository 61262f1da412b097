"""Load modes, versioned publishing and file layouts (all rows made up)."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from starling.operators import loads
from starling.operators.quality import require_unique
from starling.plans import music_jobs, star_jobs
from starling.plans.user_loads import apply_user_load
from starling.sinks import tables
from starling.sinks.files import read_quoted_csv, write_quoted_csv
from starling.plans.serving import FLAT_EVENT_SCHEMA
from tests.helpers import columns_into, land, song

T0 = dt.datetime(2022, 11, 1)


@pytest.fixture()
def target_and_batch(spark):
    target = spark.createDataFrame([(1, "a", "x", "F", "free", T0)],
                                   "user_id long, first_name string, last_name string, gender string, "
                                   "level string, last_ts timestamp_ntz")
    batch = spark.createDataFrame(
        [(1, "b", "x", "F", "paid", T0 + dt.timedelta(hours=1), 1, 0),
         (2, "c", "x", "F", "free", T0 + dt.timedelta(hours=2), 1, 1),
         (2, "d", "x", "F", "paid", T0 + dt.timedelta(hours=3), 1, 2)],
        "user_id long, first_name string, last_name string, gender string, level string, "
        "last_ts timestamp_ntz, _session long, _item int")
    return target, batch


def _pairs(df):
    return sorted((r.user_id, r.first_name, r.level) for r in df.collect())


def test_load_modes(target_and_batch):
    target, batch = target_and_batch
    assert _pairs(apply_user_load("delete_insert", target, batch)) == \
        [(1, "b", "paid"), (2, "c", "free"), (2, "d", "paid")]
    assert _pairs(apply_user_load("insert_ignore", target, batch)) == [(1, "a", "free"), (2, "c", "free")]
    assert _pairs(apply_user_load("upsert_columns", target, batch)) == [(1, "a", "paid"), (2, "d", "paid")]
    assert _pairs(apply_user_load("last_write_wins", target, batch)) == [(1, "b", "paid"), (2, "d", "paid")]
    assert len(_pairs(apply_user_load("append", target, batch))) == 4
    assert len(_pairs(apply_user_load("replace", target, batch))) == 3


def test_keyed_loads_are_idempotent(target_and_batch):
    target, batch = target_and_batch
    for mode in ("insert_ignore", "upsert_columns", "last_write_wins"):
        once = apply_user_load(mode, target, batch)
        twice = apply_user_load(mode, once, batch)
        assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())), mode


def test_late_batch_cannot_roll_back_a_level(spark, target_and_batch):
    target, _ = target_and_batch
    old = spark.createDataFrame([(1, "z", "x", "F", "paid", T0 - dt.timedelta(days=2), 1, 0)],
                                "user_id long, first_name string, last_name string, gender string, "
                                "level string, last_ts timestamp_ntz, _session long, _item int")
    assert _pairs(apply_user_load("last_write_wins", target, old)) == [(1, "a", "free")]
    assert _pairs(apply_user_load("upsert_columns", target, old)) == [(1, "a", "free")]


def test_missing_key_or_unknown_mode_raises(target_and_batch):
    target, batch = target_and_batch
    with pytest.raises(ValueError):
        loads.load("delete_insert", target, batch)
    with pytest.raises(ValueError):
        loads.load("merge_sideways", target, batch, key="user_id")


def test_delete_by_keys_tolerates_absent_keys(spark, target_and_batch):
    target, _ = target_and_batch
    keys = spark.createDataFrame([(1,), (99,)], "user_id long")
    once = loads.delete_by_keys(target, keys, "user_id")
    assert once.count() == 0
    assert loads.delete_by_keys(once, keys, "user_id").count() == 0


def test_failed_check_keeps_previous_version_readable(spark, tmp_root):
    table = os.path.join(tmp_root, "users")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    tables.publish(good, table)
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    with pytest.raises(ValueError):
        tables.publish(bad, table, checks=[require_unique(["id"])])
    assert tables.read_current(spark, table).count() == 2
    tables.publish(good.limit(1), table)
    assert tables.read_current(spark, table).count() == 1
    assert tables.versions(spark, table) == [1, 2]


def test_quoted_csv_round_trip_keeps_commas_quotes_and_blanks(spark, tmp_root):
    rows = [('Say "hi", ok', "Ann", "F", 0, "O'Neil", 1.5, "free", "A, B", 7, " padded ", "7"),
            ("x", None, "M", 1, "", None, "paid", None, 8, "y", "")]
    df = spark.createDataFrame(rows, FLAT_EVENT_SCHEMA)
    path = os.path.join(tmp_root, "csv")
    write_quoted_csv(df, path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0]), encoding="utf-8").read()
    assert text.splitlines()[1].startswith('"Say ""hi"", ok"')
    back = read_quoted_csv(spark, path, FLAT_EVENT_SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_compaction_right_sizes_files_and_sorts_rows(spark, tmp_root):
    src, dst = os.path.join(tmp_root, "small"), os.path.join(tmp_root, "compact")
    df = spark.range(0, 20000).select(
        (F.lit(2022)).alias("year"), (F.col("id") % 3 + 1).cast("int").alias("month"),
        F.timestamp_seconds(F.col("id") * 37 % 100000).alias("t"), F.col("id"))
    df.repartition(16).write.partitionBy("year", "month").parquet(src)
    out = star_jobs.compact_partitioned(spark, src, dst, ["year", "month"], "t",
                                        target_file_bytes=32 * 1024)
    assert out.count() == 20000
    current = tables.current_path(spark, dst)
    for m in (1, 2, 3):
        src_dir = os.path.join(src, "year=2022", f"month={m}")
        src_bytes = sum(os.path.getsize(os.path.join(src_dir, f)) for f in os.listdir(src_dir)
                        if f.endswith(".parquet"))
        folder = os.path.join(current.replace("file:", ""), "year=2022", f"month={m}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert 1 <= len(files) <= math.ceil(src_bytes / (32 * 1024))
        for f in files:
            ts = [r.t for r in spark.read.parquet(os.path.join(folder, f)).collect()]
            assert ts == sorted(ts)


def test_compaction_shuffles_no_list_of_cuts(spark, tmp_root, monkeypatch):
    src, written = os.path.join(tmp_root, "small"), []
    spark.range(0, 5000).select(F.lit(2022).alias("year"), F.timestamp_seconds("id").alias("t"), "id") \
        .repartition(8).write.partitionBy("year").parquet(src)
    publish = tables.publish
    monkeypatch.setattr(tables, "publish", lambda df, *args, **options: written.append(df) or publish(df, *args, **options))
    out = star_jobs.compact_partitioned(spark, src, os.path.join(tmp_root, "compact"), ["year"], "t", target_file_bytes=4096)
    # Each slice is a file of its own with a range of times that no other file reaches into.
    ranges = sorted((r.first, r.last) for r in out.groupBy(F.input_file_name()).agg(F.min("t").alias("first"), F.max("t").alias("last")).collect())
    assert len(ranges) > 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert [set(columns.values()) & {"array"} for columns in columns_into(written[0], "Repartition")] == [set()]


def test_small_folders_are_written_by_several_tasks(spark, tmp_root):
    land(spark, tmp_root, "song_catalog", [song(f"SO{i}", artist_id=f"AR{i}") for i in range(40)])
    out = music_jobs.dim_songs(spark, tmp_root)
    files = [r[0] for r in out.select(F.input_file_name()).collect()]
    assert len(files) == len(set(files)) == 40 and all("/artist_id=AR" in f for f in files)
    assert len({os.path.basename(f)[:10] for f in files}) > 4
