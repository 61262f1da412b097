"""Versioned tables: write a new version beside the old one, check it, publish.

Parquet files cannot be updated in place, and overwriting a path while a
plan still reads from it destroys the data.  A table here is therefore a
folder of numbered versions::

    <table>/v00000001/...   <table>/v00000002/...   <table>/_staging-<id>/...

A writer materialises the new contents into a hidden staging folder, runs
its checks against what was written, and only then renames the folder to
the next version number.  Readers always open the highest version, so they
see either the old table or the complete new one, never a partial write.
Old versions stay readable until a caller removes them.  One writer per
table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starling.session import path_join
from starling.sinks import fs

VERSION_PREFIX = "v"


class CheckFailed(RuntimeError):
    """A pre-publish check rejected the new version; the old one stays current."""


def versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, table):
        if name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def current_path(spark: SparkSession, table: str) -> str | None:
    vs = versions(spark, table)
    return path_join(table, f"{VERSION_PREFIX}{vs[-1]:08d}") if vs else None


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The table's newest published version."""
    path = current_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"table {table} has no published version")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = (),
            checks: Sequence[Callable[[DataFrame], None]] = (),
            expected_rows: int | None = None) -> str:
    """Write ``df`` as the next version of ``table`` after it passes ``checks``.

    Each check receives the written (staged) data and raises to refuse it.
    ``expected_rows`` reconciles the written row count with a source count.
    Returns the published version's path.
    """
    spark = df.sparkSession
    staging = path_join(table, f"_staging-{uuid.uuid4().hex[:12]}")
    # Each task moves its own files into place. That is safe, as readers see the folder only after its rename.
    writer = df.write.mode("error").option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    # Listing the files again takes long for many folders.
    staged = spark.read.parquet(staging) if checks or expected_rows is not None else None
    if expected_rows is not None:
        written = staged.count()
        if written != expected_rows:
            raise CheckFailed(f"{table}: wrote {written} rows, expected {expected_rows}")
    for check in checks:
        check(staged)
    nxt = (versions(spark, table) or [0])[-1] + 1
    target = path_join(table, f"{VERSION_PREFIX}{nxt:08d}")
    fs.rename(spark, staging, target)
    return target
