"""Typed access to the landed raw tables.

A landing folder holds one Parquet dataset per input (``activity_log.parquet``,
``song_catalog.parquet`` ...).  Each is read with its explicit schema, so
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.schemas import RAW_TABLES
from starling.session import path_join


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from landing folder ``root`` with its schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(path_join(root, f"{name}.parquet"))


class RawTables:
    """Lazy accessors for every raw table of one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
