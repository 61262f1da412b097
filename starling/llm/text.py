"""Word rules and small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

# Java pattern of a word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a UTF-8 text; none for a missing text.

    ``bytes.lower`` and ``bytes.split`` touch ASCII alone, which is the rule here.
    """
    return text.lower().split() if text else []


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as written."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a missing or blank one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_columns(docs: DataFrame, *used: str) -> tuple:
    """``docs`` with its columns named c0, c1 ... in their order, and the new names of those ``used``.

    Columns that an operator adds under names of its own then clash with none, and
    no name needs quoting. ``toDF(*docs.columns)`` gives the names back.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]
    return docs.toDF(*names), *(names[docs.columns.index(c)] for c in used)


def with_result(rows: DataFrame, read: str, work: Callable[[pa.Array], object], name: str, kind: str, arrow: pa.DataType) -> DataFrame:
    """Add column ``name``: what ``work`` gives for a batch of column ``read``, as Spark type ``kind``, which is ``arrow`` here.

    All other columns go through as they are, whatever their type and values.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = pa.array(work(batch[read]), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, result], schema=batch.schema.append(pa.field(name, arrow)))

    return rows.mapInArrow(add, rows.withColumn(name, F.lit(None).cast(kind)).schema)


def position_in_group(rows: DataFrame, group: list[str], order: list[str], out: str,
                      cells: int = 64) -> DataFrame:
    """Add ``out``: each row's gapless position, from 0, within its group.

    A group is cut into hashed cells that are numbered in parallel and set one
    after the other, so a group holding a large share of all rows is never one
    task. ``rows`` is evaluated twice and must be deterministic. Rows equal in
    every ``order`` column take positions in any order. Missing group values
    form a group of their own.
    """
    keyed = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    counts = keyed.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(g).alias(f"_start_{g}") for g in group], F.col("_cell").alias("_start_cell"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_cell = Window.partitionBy(*group, "_cell").orderBy(*order)
    numbered = keyed.withColumn("_rank", F.row_number().over(in_cell))
    same = F.col("_cell") == F.col("_start_cell")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_start_{g}"))
    return (numbered.join(starts, same)
            .withColumn(out, (F.col("_start") + F.col("_rank") - 1).cast("long"))
            .drop("_cell", "_rank", "_start", "_start_cell", *[f"_start_{g}" for g in group]))
