"""Skew-proof ordered operators against plain single-window versions."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from starling.operators.ordered import dense_sequence, with_previous


def test_previous_value_across_partitions_for_a_hot_key(spark):
    # One key holds most rows and spans every range partition.
    hot = spark.range(0, 3000).select(F.lit(1).alias("k"), F.col("id").alias("t"),
                                      F.when(F.col("id") % 7 < 3, "a").otherwise("b").alias("v"))
    cold = spark.range(0, 300).select((F.col("id") % 5 + 2).alias("k"), F.col("id").alias("t"),
                                      F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("v"))
    df = hot.unionByName(cold)
    got = with_previous(df, "k", ["t"], "v", out="p", partitions=7)
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_dense_sequence_numbers_in_order_with_offset(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    got = dense_sequence(df, [F.col("x").asc()], "n", offset=10).collect()
    assert sorted((r.x, r.n) for r in got) == [(i, i + 11) for i in range(5000)]
