"""Recommendations read the play counts once and order only the best scores."""

from __future__ import annotations

import numpy as np

from starling.plans import learning


def test_play_counts_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(user, f"S{song}", 1 + (user + song) % 3) for user in range(6) for song in range(5)]
    counts = spark.createDataFrame(rows, "user_id long, song_id string, plays long").mapInPandas(
        counted, "user_id long, song_id string, plays long")
    best = learning.recommend(counts, k=2).collect()
    assert sorted((r.user_id, r["rank"]) for r in best) == [(user, rank) for user in range(6) for rank in (1, 2)]
    assert seen.value == len(rows)


def test_best_of_rows_equals_a_full_sort_with_ties():
    scores = np.random.default_rng(1).integers(0, 4, (50, 30)).astype(float)
    for k in (1, 7, 30, 40):
        rows, columns = learning.best_of_rows(scores, k)
        wanted = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        assert (rows == np.repeat(np.arange(50), wanted.shape[1])).all()
        assert (columns == wanted.ravel()).all()
