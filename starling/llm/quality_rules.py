"""Reject texts whose statistics lie far outside what is usual for their language and source."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starling.llm.text import SPACES
from starling.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The statistics compared, each with the least spread it is taken to have. Counts
# are set against a few ordinary words more than the text has, so that short
# texts do not stand out by chance.
SPREAD = {"word_length": 0.25, "symbols": 0.02, "capitals": 0.05, "repeated_lines": 0.05, "marks": 0.05}
# Share of a group, its core, that centre and spread are estimated from; how often
# the core is chosen anew; and what makes up for the spread of a normal
# distribution that its core lacks.
CORE = 0.6
STEPS = 4
CORE_TO_WHOLE = 1.68
# Squared distance, in spreads, from which a text is rejected.
MAX_DISTANCE = 60.0
# Groups up to which their estimates are sent to every executor.
BROADCAST_GROUPS = 100_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a run of ``WINDOW`` words found at two or more places in it."""
    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def covered(runs: Column) -> Column:
            repeated = F.sort_array(F.transform(F.filter(runs, lambda run, k: (
                F.get(runs, k - 1)["h"].eqNullSafe(run["h"]) | F.get(runs, k + 1)["h"].eqNullSafe(run["h"]))),
                lambda run: run["k"]))
            return _let(repeated, lambda at: F.aggregate(
                F.transform(at, lambda here, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - here, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(placed, covered))

    def windows(all_words: Column) -> Column:
        last = F.size(all_words) - WINDOW + 1
        return F.transform(F.sequence(F.lit(1), last), lambda k: F.xxhash64(*[F.get(all_words, k + (i - 1)) for i in range(WINDOW)]))

    return _let(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(_let(windows(w), count)))


def _characters(text: Column, of: str) -> Column:
    """How many characters of a text are one of ``of``."""
    return F.length(text) - F.length(F.translate(text, of, ""))


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Counts over each whole text; a missing text has none of anything."""
    body = F.coalesce(F.col(text), F.lit(""))
    spaces = " \t\n\x0b\x0c\r"
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.translate(line, spaces, "")) > 0)
    counted = docs.select(*keep, body.alias("_text"), F.array_remove(F.split(body, SPACES, -1), "").alias("_words"), lines.alias("_lines"))
    text = F.col("_text")
    return counted.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        (F.length(text) - _characters(text, spaces)).cast("long").alias("word_chars"),
        _characters(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"), _characters(text, string.ascii_uppercase).alias("_capitals"),
        _characters(text, ".,;:!?").alias("_marks"))


def _vector() -> dict[str, Column]:
    """The compared statistics of a row of :func:`text_statistics`."""
    n = F.col("n_words")
    return {"word_length": (F.col("word_chars") + 20 * 5.0) / (n + 20), "symbols": F.col("n_symbols") / (n + 20),
            "capitals": F.sqrt(F.col("_capitals") / (F.col("word_chars") + 100)),
            "repeated_lines": F.col("n_dup_lines") / (F.col("_n_lines") + 5), "marks": F.col("_marks") / (n + 20)}


def _factored(moments: DataFrame, names: list[str], spread: dict[str, float]) -> DataFrame:
    """Turn covariances ``c_a_b`` into factors: of each statistic ``b``, the part that ``a`` explains
    (``l_a_b``), and the variance that is left (``d_b``), at least the square of its ``spread``."""
    for k, b in enumerate(names):
        for j, a in enumerate(names[:k]):
            known = sum((F.col(f"l_{e}_{a}") * F.col(f"l_{e}_{b}") * F.col(f"d_{e}") for e in names[:j]), F.lit(0.0))
            moments = moments.withColumn(f"l_{a}_{b}", (F.col(f"c_{a}_{b}") - known) / F.col(f"d_{a}"))
        known = sum((F.col(f"l_{a}_{b}") ** 2 * F.col(f"d_{a}") for a in names[:k]), F.lit(0.0))
        moments = moments.withColumn(f"d_{b}", F.greatest(F.col(f"c_{b}_{b}") - known, F.lit(spread[b] ** 2)))
    return moments.drop(*[f"c_{a}_{b}" for k, b in enumerate(names) for a in names[:k + 1]])


def _distances(rows: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance of each row from its group's centre."""
    found, added = rows.join(estimates, "_group"), [c for c in estimates.columns if c != "_group"]
    for k, b in enumerate(names):
        explained = sum((F.col(f"l_{a}_{b}") * F.col(f"z_{a}") for a in names[:k]), F.lit(0.0))
        found = found.withColumn(f"z_{b}", F.col(b) - F.col(f"m_{b}") - explained)
    total = sum((F.col(f"z_{b}") ** 2 / F.col(f"d_{b}") for b in names), F.lit(0.0))
    return found.withColumn("distance", total).drop(*added, *[f"z_{b}" for b in names])


def outlier_distances(rows: DataFrame, spread: dict[str, float]) -> DataFrame:
    """Add ``distance`` by minimum-covariance-determinant estimates of each ``_group``.

    The core of a group starts around its medians. Each step estimates mean and
    covariance from the core and takes the nearest share as the new core, which
    never raises the covariance's determinant. All groups are estimated at once,
    by sums that combine before they are shuffled. ``rows`` should be
    checkpointed, as every step reads them.
    """
    names = list(spread)
    quartiles = rows.groupBy("_group").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names])
    start = quartiles.select("_group", *[F.col(n)[1].alias(f"m_{n}") for n in names],
                             *[(((F.col(b)[2] - F.col(b)[0]) / 1.35) ** 2 if a == b else F.lit(0.0)).alias(f"c_{a}_{b}")
                               for k, b in enumerate(names) for a in names[:k + 1]])
    estimates = _factored(start, names, spread).checkpoint()
    sent = F.broadcast if estimates.count() <= BROADCAST_GROUPS else lambda table: table
    for _ in range(STEPS):
        near = _distances(rows, sent(estimates), names)
        limits = near.groupBy("_group").agg(F.percentile_approx("distance", CORE, 1000).alias("_limit")).checkpoint()
        core = near.join(sent(limits), "_group").filter("distance <= _limit")
        moments = core.groupBy("_group").agg(
            *[F.avg(n).alias(f"m_{n}") for n in names],
            *[(F.covar_pop(a, b) * CORE_TO_WHOLE).alias(f"c_{a}_{b}") for k, b in enumerate(names) for a in names[:k + 1]])
        estimates = _factored(moments, names, spread).checkpoint()
    return _distances(rows, sent(estimates), names)


def judge_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Per document: ``doc_id``, its counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails outright with fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEATED_PERCENT`` of them lie in repeated runs. Of the others those
    are kept whose squared distance from their language and source is at most
    ``max_distance``. The estimates rest on texts that do not fail outright.
    Missing texts have no words and fail. A missing language or source is a value
    like others. Every row gives a row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.struct(*groups).alias("_group"), F.col(text).alias("text"))
    counted = text_statistics(named, ["doc_id", "_group"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = counted.select("_group", *counts, failed.alias("base_failed"),
                          *[column.cast("double").alias(name) for name, column in _vector().items()]).checkpoint()
    judged = outlier_distances(rows.filter("not base_failed"), SPREAD)
    return (judged.select(*counts, "base_failed", "distance", (F.col("distance") <= max_distance).alias("kept"))
            .union(rows.filter("base_failed").select(*counts, "base_failed", F.lit(None).cast("double"), F.lit(False))))
