"""Approximate reports against exact answers; learned models against held-out data."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from starling.plans import activity, learning, music_reports, star
from starling.sources.raw import read_raw


@pytest.fixture(scope="module")
def mid_root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _log(spark, root):
    return read_raw(spark, root, "activity_log")


def _close(estimate, exact):
    return estimate == exact if exact <= 20 else abs(estimate - exact) <= 0.05 * exact


def test_daily_active_users_estimates(spark, mid_root):
    log = _log(spark, mid_root)
    est = {r.day: (r.users, r.events) for r in activity.approx_daily_active_users(log).collect()}
    rows = log.filter(F.col("ts").isNotNull() & F.col("userId").rlike("^[0-9]+$"))
    exact = rows.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day")).agg(
        F.countDistinct("userId").alias("u"), F.count(F.lit(1)).alias("e")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert _close(est[r.day][0], r.u) and est[r.day][1] == r.e


def test_listeners_per_song_estimates(spark, mid_root):
    fact = star.fact_songplays(_log(spark, mid_root), read_raw(spark, mid_root, "song_catalog"))
    est = {r.song_id: (r.listeners, r.plays)
           for r in music_reports.approx_listeners_per_song(fact).collect()}
    exact = (fact.filter("song_id IS NOT NULL AND user_id IS NOT NULL").groupBy("song_id")
             .agg(F.countDistinct("user_id").alias("l"), F.count(F.lit(1)).alias("p")).collect())
    assert len(est) == len(exact)
    for r in exact:
        assert _close(est[r.song_id][0], r.l) and est[r.song_id][1] == r.p


def test_session_length_quantiles_within_one_percent_rank(spark, mid_root):
    log = _log(spark, mid_root)
    got = {r.level: r for r in activity.approx_session_length_quantiles(log).collect()}
    ev = (log.filter(F.col("ts").isNotNull() & F.col("userId").rlike("^[0-9]+$"))
          .drop("log_file").distinct())
    per = ev.groupBy("userId", "sessionId").agg(
        F.min(F.struct("ts", "itemInSession", "level")).alias("f"),
        F.sum((F.col("page") == "NextSong").cast("int")).alias("n"))
    for level in got:
        lengths = sorted(r.n for r in per.filter(F.col("f.level") == level).collect())
        count = len(lengths)
        assert got[level].sessions == count
        for q, value in ((0.5, got[level].p50), (0.9, got[level].p90), (0.99, got[level].p99)):
            lo = np.searchsorted(lengths, value, side="left")
            hi = np.searchsorted(lengths, value, side="right")
            target = q * count
            assert lo - 0.01 * count <= target <= hi + 0.01 * count


def test_churn_scores_beat_chance_on_held_out_users(spark, mid_root, tmp_root):
    scored = learning.predict_churn(spark, mid_root, model_dir=os.path.join(tmp_root, "m")).collect()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in scored)
    hold = [(r.churn_probability, r.churned) for r in scored if r.holdout]
    for label in (True, False):
        share = sum(1 for r in scored if r.holdout and r.churned == label) / \
            sum(1 for r in scored if r.churned == label)
        assert 0.15 <= share <= 0.45
    pos = [p for p, c in hold if c]
    neg = [p for p, c in hold if not c]
    auc = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg])
    assert auc >= 0.6
    assert os.path.exists(os.path.join(tmp_root, "m", "model.json"))


def test_churn_features_ignore_cancellation_and_later_rows(spark, tmp_root):
    from tests.helpers import land, ms, play
    land(spark, tmp_root, "activity_log", [
        play(1, ms(2022, 11, 1)), play(1, ms(2022, 11, 2), item=1, page="Cancel"),
        play(1, ms(2022, 11, 2, 1), item=2, page="Cancellation Confirmation"),
        play(1, ms(2022, 11, 3), item=3, page="Thumbs Down", auth="Cancelled"),
        play(2, ms(2022, 11, 1)), play(2, ms(2022, 11, 2), item=1, page="Thumbs Down")])
    rows = {r.user_id: r for r in learning.churn_training_set(_log(spark, tmp_root)).collect()}
    assert rows[1].churned and not rows[2].churned
    assert rows[1].events == 1 and rows[1].share_thumbs_down == 0.0
    assert rows[2].share_thumbs_down == 0.5


def test_recommendations_match_popularity_on_held_out_last_plays(spark, mid_root):
    fact = star.fact_songplays(_log(spark, mid_root), read_raw(spark, mid_root, "song_catalog"))
    resolved = fact.filter("song_id IS NOT NULL AND user_id IS NOT NULL")
    w = Window.partitionBy("user_id").orderBy(F.desc("start_time"), F.desc("songplay_id"))
    last = (resolved.withColumn("r", F.row_number().over(w)).filter("r = 1")
            .select("user_id", F.col("song_id").alias("held"), "songplay_id"))
    counts = learning.play_counts(resolved.join(last.select("songplay_id"), "songplay_id", "left_anti"))
    recs = learning.recommend(counts, k=10)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("rank"), F.max("rank"))
    assert per_user.filter("n != 10").count() == 0
    hits = recs.join(last, (recs.user_id == last.user_id) & (recs.song_id == last.held)).count()
    top = counts.groupBy("song_id").agg(F.sum("plays").alias("n")).orderBy(F.desc("n"), "song_id").limit(10)
    popular_hits = last.join(top, last.held == top.song_id).count()
    users = last.count()
    n_songs = counts.select("song_id").distinct().count()
    assert hits >= 0.8 * popular_hits
    assert hits / users > 3 * 10 / n_songs  # far better than random picks


def test_any_song_can_be_recommended_by_its_final_score(spark, monkeypatch):
    """Each user plays songs of their own; one song is popular, but with others only."""
    monkeypatch.setattr(learning, "USER_BLOCK", 7)
    monkeypatch.setattr(learning, "SONG_BLOCK", 50)
    own = [(u, f"S{u:02}{k:03}", 3) for u in range(3) for k in range(150)]
    hit = [(u, "HIT", 50) for u in range(3, 20)]
    counts = spark.createDataFrame(own + hit, "user_id long, song_id string, plays long")
    recs = learning.recommend(counts, k=5, popularity_weight=10.0).collect()
    assert sorted((r.user_id, r["rank"]) for r in recs) == [(u, n) for u in range(20) for n in range(1, 6)]
    assert {r.user_id for r in recs if r.song_id == "HIT" and r["rank"] == 1} == set(range(20))
    assert {r.user_id for r in recs if r.song_id == "HIT" and r.already_played} == set(range(3, 20))


def test_segments_are_nearest_centres(spark, mid_root):
    feats = learning.behaviour_features(learning.user_events(_log(spark, mid_root)))
    model = learning.fit_segments(feats, k=4)
    centres = np.array([c for c in model.stages[-1].clusterCenters()])
    rows = model.transform(feats).select("features", "segment").collect()
    points = np.array([r.features.toArray() for r in rows])
    labels = np.array([r.segment for r in rows])
    for x, label in zip(points, labels):
        assert int(np.argmin(((centres - x) ** 2).sum(axis=1))) == label
    # A converged k-means centre is the mean of its members.
    for k in set(labels.tolist()):
        assert np.allclose(points[labels == k].mean(axis=0), centres[k], atol=1e-3)
