"""Order-dependent operators that stay parallel under key skew.

* :func:`with_previous` - the previous row's value within a key, like
  ``lag`` over a window partitioned by the key, but over range partitions
  of (key, order) so that one very active key does not become one task.
* :func:`dense_sequence` - 1..n numbering in a total order, without a
  global single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F



def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str,
                  out: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same ``key`` in ``order``.

    Like ``lag`` over a window partitioned by ``key``, but skew-proof: rows
    are range-partitioned by (key, order), so one key holding a large share
    of the rows is spread over many tasks.  Inside a partition the previous
    row is a local ``lag``; the first row of a key in a partition takes the
    last row of the preceding partition when that row has the same key.
    The per-partition summary has one row per partition.  The sorted rows
    are checkpointed so both uses see the same partitioning, even after a
    retry.  ``order`` must make the order total within a key.
    """
    sort_cols = [key, *order]
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions \
        else df.repartitionByRange(*sort_cols)
    rows = (ranged.sortWithinPartitions(*sort_cols)
            .withColumn("_pos", F.monotonically_increasing_id())
            .withColumn("_part", F.spark_partition_id())
            .checkpoint(eager=True))
    local = Window.partitionBy("_part", key).orderBy("_pos")
    rows = rows.withColumn(out, F.lag(value).over(local))
    last = rows.groupBy("_part").agg(F.max(F.struct("_pos", F.col(key).alias("k"),
                                                    F.col(value).alias("v"))).alias("_l"))
    # One row per partition: the preceding partition's last (key, value).
    carry = last.select((F.col("_part") + 1).alias("_part"), F.col("_l.k").alias("_ck"),
                        F.col("_l.v").alias("_cv"))
    joined = rows.join(F.broadcast(carry), "_part", "left")
    first_of_key = F.col(out).isNull() & (F.row_number().over(local) == 1)
    fill = F.when(first_of_key & (F.col("_ck") == F.col(key)), F.col("_cv")).otherwise(F.col(out))
    return joined.withColumn(out, fill).drop("_pos", "_part", "_ck", "_cv")


def dense_sequence(df: DataFrame, order: Sequence[Column], out: str = "seq", offset: int = 0) -> DataFrame:
    """Number rows 1..n (plus ``offset``) in the total order ``order``.

    A global sort range-partitions the rows; each row gets its position
    inside its partition, and per-partition row counts (one small row per
    partition) give each partition its starting offset.  The sorted rows
    are checkpointed to the shared checkpoint folder first, so the counts
    and the numbering see exactly the same partitioning even if a task is
    retried on another executor.  ``order`` must be a total order (end it
    with a unique column) for the numbering to be repeatable.
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .withColumn("_part", F.spark_partition_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_mid").alias("_base"))
    # One row per partition: bounded by the shuffle partition count, so this
    # small window and the broadcast below stay tiny at any data size.
    counts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = sorted_rows.join(F.broadcast(counts.select("_part", "_base", "_start")), "_part")
    return numbered.withColumn(
        out, (F.col("_mid") - F.col("_base") + F.col("_start") + 1 + F.lit(offset)).cast("bigint")
    ).drop("_mid", "_part", "_base", "_start")
