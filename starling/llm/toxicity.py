"""Toxicity of texts by two Kneser-Ney models, one of toxic and one of ordinary texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starling.llm.labelled import labelled_texts, sigmoid
from starling.llm.text import plain_columns, with_result
from starling.session import ensure_checkpoint_dir

ORDER = 5
DISCOUNT = 0.75
# Labelled documents to learn from: toxic ones, and ordinary ones.
SAMPLE = {1: 5_000, 0: 15_000}
# Lengths, in words, of the passages compared; the whole text is compared too.
PASSAGES = (1, 20, 100)
# A word counts by how far its log-ratio exceeds this; most words' ratios are chance.
MARGIN = 2.0
CACHED_WORDS = 200_000
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def grams(word: str) -> list[str]:
    """Each letter of a word, and its end, behind the ``ORDER`` - 1 characters before it."""
    padded = "^" * (ORDER - 1) + word + "$"
    return [padded[k:k + ORDER] for k in range(len(padded) - ORDER + 1)]


def _contexts(counts: dict[str, int]) -> tuple[Counter, Counter]:
    """Occurrences of each context, and the different characters seen after it."""
    total, kinds = Counter(), Counter()
    for gram, n in counts.items():
        if n:
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
    return total, kinds


def shared_backoff(seen: Iterable[str]) -> dict[str, float]:
    """Kneser-Ney probabilities of the last character of grams one character shorter.

    They rest on how many different characters stand before a gram, not on how
    often it occurs, and serve both classes.
    """
    levels, level = [], set(seen)
    for _ in range(ORDER - 1):
        levels.append(Counter(gram[1:] for gram in level))
        level = set(levels[-1])
    lower = defaultdict(lambda: 1 / max(1, len(level)))
    for counts in reversed(levels):
        total, kinds = _contexts(counts)
        lower = {gram: (n - DISCOUNT + DISCOUNT * kinds[gram[:-1]] * lower[gram[1:]]) / total[gram[:-1]]
                 for gram, n in counts.items()}
    return lower


@dataclass
class ToxicityModel:
    """Log-ratios of the two class models, and how they add up to a score."""
    seen: dict[str, float]
    unseen: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(PASSAGES) + 2))
    cache: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: dict[str, tuple[int, int]]) -> ToxicityModel:
        """``counts``: occurrences of each gram in toxic and in ordinary texts.

        A gram that neither class has seen falls back to the same probability in
        both, so only the weights of this step remain in its ratio.
        """
        lower = shared_backoff(counts)
        classes = [{g: n[k] for g, n in counts.items()} for k in (0, 1)]
        stats = [_contexts(c) for c in classes]

        def back(k: int, context: str) -> float:
            total, kinds = stats[k]
            return DISCOUNT * kinds[context] / total[context] if total[context] else 1.0

        def probability(k: int, gram: str) -> float:
            own = max(classes[k][gram] - DISCOUNT, 0) / max(1, stats[k][0][gram[:-1]])
            return own + back(k, gram[:-1]) * lower[gram[1:]]

        return cls({g: math.log(probability(0, g) / probability(1, g)) for g in counts},
                   {c: math.log(back(0, c) / back(1, c)) for c in {g[:-1] for g in counts}})

    def word(self, word: str) -> float:
        """Log-likelihood of a word in toxic texts less that in ordinary texts."""
        ratio = self.cache.get(word)
        if ratio is None:
            ratio = 0.0
            for gram in grams(word):
                found = self.seen.get(gram)
                ratio += self.unseen.get(gram[:-1], 0.0) if found is None else found
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = ratio
        return ratio

    def compare(self, text: str | None) -> list[float]:
        """Differences of the log-likelihoods per word: of the most toxic passage of each length, and of the text."""
        ratios = np.maximum(np.array([self.word(w) for w in letter_words(text)]) - MARGIN, 0)
        if not len(ratios):
            return [0.0] * (len(PASSAGES) + 1)
        ends = np.concatenate([[0.0], np.cumsum(ratios)])
        lengths = [min(length, len(ratios)) for length in PASSAGES]
        return [float((ends[n:] - ends[:-n]).max() / n) for n in lengths] + [float(ratios.mean())]

    def score(self, compared: np.ndarray) -> np.ndarray:
        return sigmoid(compared @ self.weights[:-1] + self.weights[-1])

    def calibrate(self, compared: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Weighted logistic regression from the compared likelihoods to the label, by Newton steps."""
        x = np.column_stack([compared, np.ones(len(compared))])
        ridge = np.diag([0.01] * (x.shape[1] - 1) + [1e-6])
        self.weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = sigmoid(x @ self.weights)
            slope = x.T @ (weight * (toxic - p)) - ridge @ self.weights
            curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
            step = np.linalg.solve(curve, slope)
            self.weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = {1: Counter(), 0: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            found[label].update(letter_words(text))
        counts = {1: Counter(), 0: Counter()}
        for label, words in found.items():
            for word, n in words.items():
                for gram in grams(word):
                    counts[label][gram] += n
        both = list(counts[1].keys() | counts[0].keys())
        yield pd.DataFrame({"gram": both, "toxic": [counts[1][g] for g in both], "ordinary": [counts[0][g] for g in both]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, label: str = "toxic",
                   sample: dict[int, int] = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit the class models and their calibration on a bounded sample of labelled documents.

    The calibration is set with models of two thirds of the sample and the
    texts of the last third, which they have not seen; the models are then fitted
    to the whole sample. Without toxic documents every score is 0.5 or less.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labelled_texts(docs, labels, label, sample, may_learn, doc_id, text)
    known = known.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3))).checkpoint()
    model = _fit_classes(known.filter("part > 0"))
    rest = compare_texts(known.filter("part = 0"), model, ["label", "weight"], "text").toPandas()
    if len(rest):
        model.calibrate(np.array(rest["compared"].tolist()), rest["label"].to_numpy(float), rest["weight"].to_numpy())
    whole = _fit_classes(known)
    whole.weights = model.weights
    return whole


def _fit_classes(known: DataFrame) -> ToxicityModel:
    counts = (known.select("text", "label").mapInPandas(_count_grams, "gram string, toxic long, ordinary long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toPandas())
    return ToxicityModel.fit(dict(zip(counts["gram"], zip(counts["toxic"].tolist(), counts["ordinary"].tolist()))))


def compare_texts(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str) -> DataFrame:
    """Columns ``keep`` and ``compared``, the model's likelihood differences of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_result(docs.select(*keep, text), text, lambda texts: [shared.value.compare(t) for t in texts.to_pylist()],
                       "compared", "array<double>", pa.list_(pa.float64())).select(*keep, "compared")


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document; only the text is looked at.

    A missing text, or one without letters, is compared as if both models
    found it equally likely.
    """
    weights = model.weights.tolist()
    total = sum((F.col("compared")[k] * w for k, w in enumerate(weights[:-1])), F.lit(weights[-1]))
    return compare_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), model, ["doc_id"], "text") \
        .select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Keep the documents that score under ``threshold``; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        compared = np.array([shared.value.compare(t) for t in texts.to_pylist()])
        return shared.value.score(compared.reshape(len(texts), len(shared.value.weights) - 1))

    rows, text = plain_columns(docs, text)
    return (with_result(rows, text, score, "score", "double", pa.float64())
            .filter(F.col("score") < threshold).drop("score").toDF(*docs.columns))
