"""Corpus jobs over a landing folder: each reads whole tables and returns its report.

A landing folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id,
url, html) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starling.llm import (alignment, decontaminate, html_text, language_model, lexical_search, mixing, private_data,
                          quality_model, quality_rules, sharding, simhash, toxicity, url_filter)
from starling.llm.labelled import hash_fold
from starling.llm.text import word_count
from starling.session import ensure_checkpoint_dir, path_join

SHARDS = 40
# Scores from which a text counts as good, and as toxic.
GOOD_FROM = 0.5
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(root, f"{name}.parquet"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is also in the benchmark, and in which items.

    A passage is ten consecutive words of an item. ``items_sha256`` is the digest
    of the comma-joined item ids.
    """
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document when the corpus is cut into equal parts by bytes."""
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", "text", sharding.row_bytes(F.col("text")).alias("size"),
                       F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return (sharding.assign_shards(rows, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes, repeats counted."""
    ensure_checkpoint_dir(spark)
    docs = (read_table(spark, root, "documents")
            .select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint())
    mixed = mixing.mix_sources(docs, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the place rule that decided."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, learned from two thirds of the labels."""
    docs, held_out = read_table(spark, root, "documents"), hash_fold(F.col("doc_id"), 3) == 1
    model = quality_model.learn_quality(docs, read_table(spark, root, "labels"), ~held_out)
    return _judged(quality_model.score_quality(docs, model), held_out, GOOD_FROM)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document's text is, learned from three quarters of the labels."""
    docs, held_out = read_table(spark, root, "documents"), hash_fold(F.col("doc_id"), 4) == 2
    model = toxicity.learn_toxicity(docs, read_table(spark, root, "labels"), ~held_out)
    return _judged(toxicity.score_toxicity(docs, model), held_out, TOXIC_FROM)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over each document's text, and whether the quality rules keep it."""
    return quality_rules.judge_texts(read_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of each document's text, learned from six sevenths of the documents."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(hash_fold(F.col("doc_id"), 7) == 2, F.lit(False))
    model, counts = language_model.learn_language(docs.filter(~held_out))
    return language_model.score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, comments and the like."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in each document's text.

    The counts and ``base_sha256`` cover what fixed patterns find; ``spans`` also
    lists what a model adds. A find is written as kind:start:end, ends excluded.
    """
    found = private_data.find_private_data(read_table(spark, root, "documents"))
    by_pattern = F.filter("spans", lambda span: span["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select("doc_id", *map(count, private_data.PATTERN_KINDS),
                        F.sha2(written(by_pattern).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document's text."""
    return alignment.align_tokenizers(read_table(spark, root, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def item_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
