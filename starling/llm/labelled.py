"""A bounded sample of labelled documents, for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def hash_fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a document, by the CRC-32 of its id as text; missing for a missing id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bounds: dict[int, int],
                   may_learn: Column | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``weight`` of at most ``bounds[label]`` labelled ids of each class.

    The weights, 1 on average, give the classes the shares that they have among
    all labels, whatever the bounds leave of each. Scores so mean the same at any size.

    ``may_learn`` says, over the labels' ``doc_id``, which rows may be learned
    from (all, if not given). The ids with the smallest hashes are taken, so reruns agree. Rows
    without an id or a label are passed over; an id with both labels counts as 1.
    """
    known = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
             .filter((F.lit(True) if may_learn is None else may_learn) & F.col("doc_id").isNotNull() & F.col("label").isNotNull())
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    sizes = dict(known.groupBy("label").count().collect())
    taken = {value: min(most, sizes.get(value, 0)) for value, most in bounds.items()}
    every = sum(sizes.get(value, 0) for value in bounds)
    parts = []
    for value, most in bounds.items():
        one, hashed = known.filter(F.col("label") == value), F.xxhash64("doc_id")
        if sizes.get(value, 0) > 2 * most:
            # Hashes are even, so this leaves about twice the bound: each task then sorts and sends few rows.
            one = one.filter(hashed < 2 * most * (1 << 64) // sizes[value] - (1 << 63))
        weight = sizes[value] / taken[value] * sum(taken.values()) / every if taken[value] else 1.0
        parts.append(one.orderBy(hashed, "doc_id").limit(most).withColumn("weight", F.lit(weight)))
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.union(part)
    # The limits above bound what is broadcast.
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
