"""Turn raw documents into the shards of a training corpus.

    python corpus_pipeline.py /data/raw /data/corpus

Each stage gets what the one before it kept, written as Parquet and read again,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from starling.llm import decontaminate, mixing, sharding, simhash, toxicity
from starling.llm.jobs import SHARDS, TOXIC_FROM, read_table
from starling.session import build_session, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that a model of the labelled ones does not find toxic."""
    model = toxicity.learn_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def remove_test_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    return decontaminate.remove_passages(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's share of words asks for."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("decontamination", remove_test_passages), ("mixture", mix_sources), ("shards", assign_shards)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    raw, corpus = sys.argv[1:]
    run(build_session(), raw).write.partitionBy("shard").parquet(corpus)
