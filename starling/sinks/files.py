"""File layouts: partitioned, clustered (range-sorted) and quoted-CSV writes."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.session import local_path, path_join
from starling.sinks import fs


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      mode: str = "overwrite", sort_by: Sequence[str] = ()) -> None:
    """Write Parquet partitioned into ``key=value`` folders.

    The rebalance hint lets AQE shape the shuffle so each task writes a few
    folders with right-sized files instead of every task writing a small
    file into every folder.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)


def clustered(df: DataFrame, cluster_by: Sequence[str], sort_by: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """Range-partition by ``cluster_by`` and sort each partition by it and ``sort_by``.

    Each output file then covers a narrow, contiguous key range, so Parquet
    min/max statistics let a point lookup on the cluster key skip almost
    every file (the effect of a partition key plus clustering columns).
    Without ``partitions``, adaptive execution merges adjacent ranges up to
    its advisory size, so file sizes follow the data volume.
    """
    ranged = df.repartitionByRange(partitions, *cluster_by) if partitions \
        else df.repartitionByRange(*cluster_by)
    return ranged.sortWithinPartitions(*cluster_by, *sort_by)


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str],
                    sort_by: Sequence[str] = (), partitions: int | None = None,
                    mode: str = "overwrite") -> None:
    clustered(df, cluster_by, sort_by, partitions).write.mode(mode).parquet(path)


def write_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int) -> None:
    """Write a catalog table dealt into ``buckets`` by ``keys``, one sorted file each.

    Joins and groupings on these keys then read the table without a shuffle, so it
    pays for a large table that is joined again and again on one key.
    """
    df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)


# NULL is written as \N so that it stays distinct from empty text. Text that reads
# like it, with any number of backslashes, gets one more and loses it when read.
CSV_NULL = "\\N"


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(name)).alias(name) if kind == "string" else name for name, kind in df.dtypes])


# A single CSV file, and the pieces it is joined from. Readers of the folder see the file only.
SINGLE_CSV, CSV_PIECES = "part-00000.csv", "_pieces"
PIECE_ROWS = 500_000


def write_quoted_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """UTF-8 CSV with a header and every field quoted; quotes are doubled. Returns the folder to read it back from.

    ``single_file`` produces one file, as a flat-file hand-off needs. On a disk,
    own or shared, many tasks write it: each its own piece, which then is copied to its place
    in the file. The pieces stay, as values may hold line breaks, so that one
    task has to read a whole file. Other storage cannot write in the middle of a
    file; there a single task writes all of it.
    """
    spark = df.sparkSession
    df = _text_columns(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    joined = single_file and fs.is_local(spark, path)
    if joined and any(n.endswith(".csv") and n != SINGLE_CSV for n in fs.list_names(spark, path, dirs_only=False)):
        raise FileExistsError(f"{path} holds other CSV files")
    folder = path_join(path, CSV_PIECES) if joined else path
    out = df.repartition(1) if single_file and not joined else df
    (out.write.mode("overwrite").option("maxRecordsPerFile", PIECE_ROWS if joined else 0)
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", CSV_NULL).option("encoding", "UTF-8").csv(folder))
    if joined:
        header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns) + "\n"
        _join_pieces(spark, local_path(folder), local_path(path_join(path, SINGLE_CSV)), len(header.encode("utf-8")))
    return folder


def _join_pieces(spark: SparkSession, folder: str, target: str, header: int) -> None:
    """Copy all CSV files of a folder into one, each by a task of its own. Only the first keeps its ``header`` bytes."""
    pieces, end = [], 0
    for name in sorted(n for n in os.listdir(folder) if n.endswith(".csv")):
        skip = header if pieces else 0
        pieces.append((os.path.join(folder, name), skip, end))
        end += os.path.getsize(os.path.join(folder, name)) - skip
    staged = os.path.join(folder, f"_joined-{uuid.uuid4().hex[:12]}")
    with open(staged, "xb"):
        pass

    def copy(piece) -> None:
        source, skip, at = piece
        with open(source, "rb") as rows, open(staged, "r+b") as out:
            rows.seek(skip)
            out.seek(at)
            shutil.copyfileobj(rows, out, 1 << 20)

    spark.sparkContext.parallelize(pieces, len(pieces)).foreach(copy)
    os.replace(staged, target)


def read_quoted_csv(spark, path: str, schema) -> DataFrame:
    rows = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("nullValue", CSV_NULL).option("multiLine", True).csv(path))
    return _text_columns(rows, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c))



def append_csv(spark, csv_path: str, table: str, target_schema, source_names: dict | None = None,
               partition_by=()) -> int:
    """Append a CSV file (with a header) into the named columns of a Parquet table.

    Columns are matched by name (``source_names`` maps target -> CSV header
    where they differ), converted with ``try_cast``, and missing ones are
    NULL.  Returns the number of rows appended.
    """
    names = source_names or {}
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .csv(csv_path)
    present = set(raw.columns)
    cols = []
    for field in target_schema.fields:
        src = names.get(field.name, field.name)
        col = F.col(f"`{src}`").try_cast(field.dataType) if src in present \
            else F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    rows = raw.select(*cols)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)
    return raw.count()
