"""Mix the sources of a corpus to target shares of words."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from starling.llm.text import plain_columns, position_in_group, word_count

# Words of a source's budget that the exact fit settles.
FIT_WORDS = 50_000


def fit_budget(counts: dict[int, int], budget: int, fit_words: int = FIT_WORDS) -> dict[int, int]:
    """How many documents of each length to take so that their words come closest to ``budget``, from below.

    ``counts`` gives the documents of each length. All lengths first give the
    same share, so the choice resembles the source; the longest lengths that fit
    then fill up, until ``fit_words`` are left; a bounded knapsack settles these.
    """
    counts = {length: n for length, n in counts.items() if length > 0}
    total = sum(length * n for length, n in counts.items())
    if budget >= total:
        return counts
    taken = {length: n * budget // total for length, n in counts.items()}
    rest = budget - sum(length * n for length, n in taken.items())
    for length in sorted(counts, reverse=True):
        more = min(counts[length] - taken[length], max(0, rest - fit_words) // length)
        taken[length] += more
        rest -= more * length

    # Bit s of a number says whether the words s can be reached so far.
    reach, steps, within = 1, [], (1 << rest + 1) - 1
    for length in sorted(counts):
        free, size = min(counts[length] - taken[length], rest // length), 1
        while free > 0 and not reach >> rest & 1:
            size = min(size, free)
            steps.append((length, size, reach))
            reach |= reach << length * size & within
            free, size = free - size, size * 2
    left = reach.bit_length() - 1
    for length, size, before in reversed(steps):
        if not before >> left & 1:
            taken[length] += size
            left -= length * size
    return taken


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in code point order, a missing one last, get the weights in turn.
    They share ``budget`` times all words by weight; no target exceeds
    ``max_repeats`` times its source, and the excess is shared again by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))) + 1))
               .withColumn("most", F.col("source_size").cast("double") * max_repeats)
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at. The level is what a unit of weight
    # gets once those before are full, at the first source that it does not fill.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (weighed.withColumn("level", (F.sum("source_size").over(everything) * budget
                                           - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                                 / F.sum("weight").over(onward)))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(F.least("most", F.col("weight") * level), "most").alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5,
                max_repeats: int = 2, seed: int = 7, doc_id: str = "doc_id", source: str = "source",
                text: str | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes a document).

    ``size`` is a document's number of words. A source is taken whole as often
    as its target allows; a seeded choice of documents, fitted by length, covers
    the rest. Documents without words are taken with every whole pass only.
    Repeated rows are chosen one by one. Reruns agree. Existing columns of the
    added names are replaced; ``text``, if given, tells documents of one id apart.
    """
    added = ["size", "source_size", "target", "copies"]
    rows = docs.withColumn("_size", size).drop(*added).withColumn("_source", F.col(source))
    lengths = rows.groupBy("_source", "_size").agg(F.count(F.lit(1)).alias("n"))
    sizes = lengths.groupBy(F.col("_source").alias("source")).agg(F.sum(F.col("_size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, budget, max_repeats)

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        whole, target = int(part["source_size"].iloc[0]), float(part["target"].iloc[0])
        passes = min(max_repeats, int(target // whole)) if whole else 0
        more = fit_budget(dict(zip(part["_size"].tolist(), part["n"].tolist())), round(target) - passes * whole) \
            if passes < max_repeats else {}
        return part.assign(passes=passes, more=[more.get(length, 0) for length in part["_size"].tolist()]).drop(columns="n")

    # One row for each length of a source: counts, however many documents there are.
    plan = (lengths.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
            .groupBy("_source").applyInPandas(
                choose, "_source string, _size long, source_size long, target double, passes int, more long")
            .withColumnsRenamed({"_source": "_plan_source", "_size": "_plan_size"}))
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(seed), doc_id, *([text] if text else [])))
    placed = position_in_group(rows, ["_source", "_size"], ["_draw"], "_position")
    return (placed.join(plan, F.col("_source").eqNullSafe(F.col("_plan_source")) & (F.col("_size") == F.col("_plan_size")))
            .withColumn("copies", F.col("passes") + (F.col("_position") < F.col("more")).cast("int"))
            .select(*[c for c in docs.columns if c not in added], F.col("_size").alias("size"),
                    "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                    weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5, max_repeats: int = 2,
                    seed: int = 7) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, columns unchanged."""
    rows, doc_id, source, text = plain_columns(docs, doc_id, source, text)
    mixed = mix_sources(rows, word_count(F.col(text)), weights, budget, max_repeats, seed, doc_id, source, text)
    return (mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*rows.columns).toDF(*docs.columns))
