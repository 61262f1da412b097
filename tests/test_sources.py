"""File readers, catalog helpers and the JDBC round trip (all inputs made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F, types as T
from starling.sinks import catalog


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_catalog_helpers(spark, tmp_root):
    catalog.reset_namespace(spark, "starling_test", location=os.path.join(tmp_root, "db"))
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("level", T.StringType())])
    catalog.reset_tables(spark, {"starling_test.users": schema}, os.path.join(tmp_root, "tables"))
    spark.createDataFrame([(1, "free")], schema).write.insertInto("starling_test.users")
    catalog.clone_empty(spark, "starling_test.users", "starling_test.users_next")
    assert spark.table("starling_test.users_next").count() == 0
    catalog.truncate(spark, "starling_test.users")
    assert spark.table("starling_test.users").count() == 0
    got = catalog.sql_over_views(spark, {"t": spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")},
                                 "SELECT v FROM t WHERE k = :k", {"k": 2}).collect()
    assert [r.v for r in got] == ["b"]
    spark.catalog.setCurrentDatabase("default")
    spark.sql("DROP DATABASE starling_test CASCADE")


def test_append_csv_into_named_columns(spark, tmp_root):
    from starling.sinks.files import append_csv
    path = os.path.join(tmp_root, "batch.csv")
    _write(path, "level,userId,extra\npaid,7,x\nfree,8,y\n")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("level", T.StringType()),
                           T.StructField("gender", T.StringType())])
    table = os.path.join(tmp_root, "users")
    assert append_csv(spark, path, table, schema, {"user_id": "userId"}) == 2
    append_csv(spark, path, table, schema, {"user_id": "userId"})
    rows = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert rows == [(7, "paid", None), (7, "paid", None), (8, "free", None), (8, "free", None)]


def test_command_line_runner_writes_a_job_result(spark, small_root, tmp_root):
    from starling.cli import main
    out = os.path.join(tmp_root, "top")
    assert main(["top_artists", small_root, "--param", "k=3", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def _lines(df):
    return sorted(tuple(r) for r in df.select("path", F.col("value").cast("binary")).collect())
