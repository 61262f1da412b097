"""Log-probabilities of whole texts under a log-bilinear neural model.

Word counts and word pairs are gathered from every training text. The model, which
predicts a word from the one before it, is trained on these pairs, so its cost
does not depend on the number of texts.

The commonest words are predicted themselves. All others, new ones included, are
predicted by a group that their last letters name, and within it by their counts,
so the probabilities of all words sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from starling.llm.text import SPACES, lower_ascii, words_of
from starling.session import ensure_checkpoint_dir

COMMON = 700
GROUPS = 255
OUTPUTS = COMMON + GROUPS
# Words whose counts are sent to every executor; counts of the others are joined.
SENT_WORDS = 200_000
# What ends a text. No word is empty.
END = b""

DIMENSIONS = 32
NOISE = 10
TRAINING_STEPS = 250
LEARNING_RATE = 0.05


def group_of(word: bytes) -> int:
    """Output that stands for a word which is not one of the commonest."""
    return COMMON + crc32(word[-3:]) % GROUPS


def train_log_bilinear(pairs: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 1) -> np.ndarray:
    """log10 P(next | previous) from counts of output pairs, by noise-contrastive estimation.

    An output has one vector; a matrix turns the previous output's vector into the
    prediction. The model learns to tell observed pairs from ``NOISE`` times as
    many with the second output drawn by frequency. All pairs are weighed in each
    step, the noise by its expectation. The rows are then normalised.
    """
    size = len(pairs)
    draw = np.random.default_rng(seed)
    total = max(1.0, pairs.sum())
    data = (pairs / total).astype(np.float32)
    frequency = ((pairs.sum(0) + 1) / (pairs.sum() + size)).astype(np.float32)
    noise = NOISE * data.sum(1, keepdims=True) * frequency
    offset = np.log(NOISE * frequency)
    weights = [draw.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32), np.eye(DIMENSIONS, dtype=np.float32),
               np.log(frequency)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        vectors, turn, bias = weights
        context = vectors @ turn
        true = 1 / (1 + np.exp(np.clip(offset - bias - context @ vectors.T, -60, 60)))
        slope = data * (1 - true) - noise * true
        back = slope @ vectors
        slopes = [slope.T @ context + back @ turn.T, vectors.T @ back, slope.sum(0)]
        rate = LEARNING_RATE * (1 - step / (steps + 1))
        for w, g, a, b in zip(weights, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w += rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-10)
    vectors, turn, bias = weights
    scores = (vectors @ turn @ vectors.T + bias).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """What scoring needs of the counts, and the trained table of log-probabilities."""
    ranks: dict[bytes, int]         # of the sent words, the commonest first
    gains: np.ndarray               # log10(count + 1) by rank
    tokens: int                     # all training tokens
    distinct: int                   # different ones
    group_sizes: np.ndarray         # log10 of what a group's counts are divided by
    table: np.ndarray | None = None

    def outputs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each word (-1 if not sent) and its output."""
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int64, len(words))
        outputs = ranks.copy()
        for at in np.flatnonzero((ranks < 0) | (ranks >= COMMON)).tolist():
            outputs[at] = group_of(words[at])
        return ranks, outputs

    def measure(self, text: bytes | None) -> tuple[int, int, float, float, list[str]]:
        """Tokens, sent ones among them, their part of the base and the model score, and the words left."""
        words = [*words_of(text), END]
        ranks, outputs = self.outputs(words)
        sent = ranks >= 0
        gains = self.gains[ranks[sent]]
        base = gains.sum() - len(words) * np.log10(self.tokens + self.distinct + 1)
        grouped = outputs >= COMMON
        score = (self.table[np.roll(outputs, 1), outputs].sum() + self.gains[ranks[sent & grouped]].sum()
                 - self.group_sizes[outputs[grouped] - COMMON].sum())
        return len(words), int(sent.sum()), float(base), float(score), [words[k].decode() for k in np.flatnonzero(~sent)]


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and ``n`` over whole texts; each text also has one empty word, its end."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), SPACES, -1), "")
    return (docs.select(F.explode(F.array_append(words, "")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _group_sizes(counts: DataFrame, common: list[str]) -> np.ndarray:
    """log10 of occurrences, different words and one more, of each group."""
    known = {word.encode() for word in common}

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.ones(GROUPS)
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"].tolist()):
                if word not in known:
                    total[group_of(word) - COMMON] += n + 1
        yield pd.DataFrame({"at": range(GROUPS), "size": total - 1})

    found = (counts.select(F.col("word").cast("binary").alias("word"), "n").mapInPandas(add_up, "at int, size double")
             .groupBy("at").agg(F.sum("size").alias("size")).collect())
    sizes = np.ones(GROUPS)
    for row in found:
        sizes[row["at"]] += row["size"]
    return np.log10(sizes)


def _pair_counts(docs: DataFrame, model: LanguageModel, text: str) -> np.ndarray:
    """How often each output follows each other one in whole texts; a text starts behind an end."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(OUTPUTS * OUTPUTS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                outputs = shared.value.outputs([*words_of(value), END])[1]
                np.add.at(total, np.roll(outputs, 1) * OUTPUTS + outputs, 1)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    # At most OUTPUTS squared rows reach the driver.
    found = (docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "at long, n long")
             .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(OUTPUTS * OUTPUTS)
    pairs[found["at"].to_numpy(np.int64)] = found["n"]
    return pairs.reshape(OUTPUTS, OUTPUTS)


def learn_language(docs: DataFrame, text: str = "text") -> tuple[LanguageModel, DataFrame]:
    """Train on all of ``docs``; returns the model and the counts of all words (``word``, ``n``)."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Kept in order, so the driver is sent the first rows only and not the commonest of every partition.
    counts = count_tokens(docs, text).orderBy(F.desc("n"), "word").checkpoint()
    totals = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    sent = pd.DataFrame(counts.take(SENT_WORDS), columns=["word", "n"])
    # The end of a text is always predicted itself.
    sent = pd.concat([sent[sent["word"] == ""], sent[sent["word"] != ""]])
    words = sent["word"].tolist()
    model = LanguageModel({w.encode(): k for k, w in enumerate(words)}, np.log10(sent["n"].to_numpy(float) + 1),
                          totals[0] or 0, totals[1], _group_sizes(counts, words[:COMMON]))
    model.table = train_log_bilinear(_pair_counts(docs, model, text))
    return model, counts


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text and its end,
    ``base_score`` that of single words by their counts, with one added to each.
    ``n_known`` tokens were seen in training. A missing text is an empty one.
    Repeated rows each return a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.measure(t) for t in batch["text"]],
                                 columns=["n_tokens", "n_sent", "base", "model", "words"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    # The row numbers are fixed by the checkpoint.
    measured = (texts.mapInPandas(measure, f"doc_id {kind}, n_tokens long, n_sent long, base double, model double, words array<string>")
                .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rest = (measured.select("row", F.explode("words").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("gain")))
    known, gain = F.coalesce("known", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return measured.drop("words").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_sent") + known).alias("n_known"), (F.col("base") + gain).alias("base_score"),
        (F.col("model") + gain).alias("score"))
