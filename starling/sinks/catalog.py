"""Namespaces, table definitions and views in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, types as T


def _q(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def reset_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop a database with everything in it, create it again and make it current."""
    spark.sql(f"DROP DATABASE IF EXISTS {_q(name)} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE {_q(name)}{where}")
    spark.catalog.setCurrentDatabase(name)


def reset_tables(spark: SparkSession, tables: Mapping[str, T.StructType],
                 location_root: str | None = None) -> None:
    """Drop each table if it exists and create it empty with its schema (Parquet)."""
    for name, schema in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
        path = f"{location_root.rstrip('/')}/{name.split('.')[-1]}" if location_root else None
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def clone_empty(spark: SparkSession, source: str, target: str) -> None:
    """Create ``target`` as an empty table with the definition of ``source``."""
    spark.sql(f"CREATE TABLE {_q(target)} LIKE {_q(source)}")


def truncate(spark: SparkSession, table: str) -> None:
    """Remove every row; works for managed and external (path-based) tables alike."""
    schema = spark.table(table).schema
    spark.createDataFrame([], schema).write.insertInto(table, overwrite=True)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str,
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run a parameterised query over them.

    Values are passed as named parameters (``:name``), never formatted into
    the query text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
