"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature, or one pair of features, at a
time. Their sum is a lookup table for each, so a text's score is a sum of table
entries, and every entry can be read and judged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from starling.llm.labelled import labelled_texts, sigmoid

# Labelled documents to learn from: poor ones, and good ones.
SAMPLE = {0: 10_000, 1: 20_000}
BINS = 32
_PUNCTUATION = re.compile(r"[^\w\s]")
_SENTENCE_END = re.compile(r"[.!?](?=\s|\Z)")

FEATURES = ("log_words", "mean_word_length", "punctuation_per_word", "upper_share", "digit_share", "distinct_words",
            "top_word_share", "same_as_previous", "repeated_triples", "repeated_lines", "sentence_length",
            "odd_ends", "lone_marks")


def text_features(text: str | None) -> list[float]:
    """What the model looks at, in the order of ``FEATURES``; zeros for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    counts = Counter(words)
    triples = len(words) - 2
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    letters = sum(map(len, words))
    upper = sum(map(str.isupper, words))
    return [np.log1p(n), letters / n, len(_PUNCTUATION.findall(text)) / n, upper / n,
            sum(map(text.count, "0123456789")) / size, len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n,
            1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples > 0 else 0.0,
            1 - len(set(lines)) / len(lines), n / (1 + len(_SENTENCE_END.findall(text))),
            sum(text.count(mark + " ") for mark in "#$%&*!|<>") / n, counts.get("|", 0) / n]


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value for each bin of a tree that cuts a row of bins ``depth`` times over."""
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope), np.cumsum(weight)
        gain = s[:-1] ** 2 / (w[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(np.argmax(gain)) + 1
        return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + 1))


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values and gain of the best tree that cuts a grid once each way."""
    def parts(grid: np.ndarray) -> np.ndarray:
        sums = grid.cumsum(0).cumsum(1)
        low = sums[:-1, :-1]
        left, top, all_ = sums[:-1, -1:], sums[-1:, :-1], sums[-1, -1]
        return np.stack([low, left - low, top - low, all_ - left - top + low])

    s, w = parts(slope), parts(weight)
    gain = (s ** 2 / (w + 1)).sum(0)
    a, b = np.unravel_index(np.argmax(gain), gain.shape)
    value = s[:, a, b] / (w[:, a, b] + 1)
    out = np.empty(slope.shape)
    out[:a + 1, :b + 1], out[:a + 1, b + 1:], out[a + 1:, :b + 1], out[a + 1:, b + 1:] = value
    return out, float(gain[a, b] - slope.sum() ** 2 / (weight.sum() + 1))


@dataclass
class AdditiveModel:
    """Bin edges and score tables of single features and of pairs."""
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        if not self.edges:
            return np.full(len(x), 0.5)
        at = self.bins(x)
        total = self.base + self.single[np.arange(at.shape[1]), at].sum(1)
        for (a, b), table in self.pairs.items():
            total += table[at[:, a], at[:, b]]
        return sigmoid(total)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, rounds: int = 150, pairs: int = 8,
            rate: float = 0.15) -> AdditiveModel:
        """Boost single features in turn, then the ``pairs`` that explain most of what is left.

        Rows count by their ``weight``, or alike if it is not given.
        """
        weight = np.ones(len(y)) if weight is None else weight
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        model = cls([np.unique(np.quantile(column, quantiles)) for column in x.T])
        share = ((weight * y).sum() + 1) / (weight.sum() + 2)
        model.base = float(np.log(share / (1 - share)))
        model.single = np.zeros((x.shape[1], BINS))
        at, total = model.bins(x), np.full(len(y), model.base)

        def residual(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = sigmoid(total)
            return np.bincount(cells, weight * (y - p), size), np.bincount(cells, weight * p * (1 - p), size)

        for _ in range(rounds):
            for k in range(x.shape[1]):
                step = rate * _tree(*residual(at[:, k], BINS))
                model.single[k] += step
                total += step[at[:, k]]

        def grid(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
            cells = at[:, pair[0]] * BINS + at[:, pair[1]]
            return _quarters(*(sums.reshape(BINS, BINS) for sums in residual(cells, BINS * BINS)))

        gains = {pair: grid(pair)[1] for pair in combinations(range(x.shape[1]), 2)}
        chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
        model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
        for _ in range(rounds // 3):
            for pair, table in model.pairs.items():
                step = rate * grid(pair)[0]
                table += step
                total += step[at[:, pair[0]], at[:, pair[1]]]
        return model


def measure_texts(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    """Columns ``keep`` and ``features``, the features of each whole text."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keep].assign(features=[text_features(t) for t in batch[text]])

    rows = docs.select(*keep, text)
    return rows.mapInPandas(measure, rows.select(*keep, F.array(F.lit(0.0)).alias("features")).schema)


def learn_quality(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, label: str = "quality",
                  sample: dict[int, int] = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Fit the model on a bounded sample of labelled documents; without any, every score is 0.5."""
    known = measure_texts(labelled_texts(docs, labels, label, sample, may_learn, doc_id, text), ["doc_id", "label", "weight"],
                          "text")
    known = known.toPandas().sort_values("doc_id", kind="stable")
    if known.empty:
        return AdditiveModel()
    return AdditiveModel.fit(np.array(known["features"].tolist()), known["label"].to_numpy(float),
                             known["weight"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better texts) for every document.

    Only the text is looked at. Missing and blank texts share one score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([text_features(t) for t in batch["text"]]).reshape(len(batch), -1)
            yield batch[["doc_id"]].assign(score=shared.value.score(x))

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(score, rows.select("doc_id", F.lit(0.0).alias("score")).schema)
