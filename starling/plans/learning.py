"""Learned models over listening behaviour: churn scores, song recommendations
and listener segments, all trained with Spark MLlib on per-user features.

Features are aggregated per user with one distributed group-by; only the
fitted model coefficients (and small evaluation numbers) reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starling.functions.columns import digits_to_long, is_digits
from starling.operators.ordered import dense_sequence
from starling.plans import star
from starling.schemas import EVENT_FIELDS
from starling.session import path_join, scratch_path
from starling.sinks import fs
from starling.sources.raw import read_raw

CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")
CHURN_PAGE = "Cancellation Confirmation"
CANCELLED_AUTH = "Cancelled"

# Pages whose per-user share of events describes how someone uses the service.
BEHAVIOUR_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend",
                   "Roll Advert", "Home", "Logout", "Help", "Settings", "Error", "Downgrade",
                   "Upgrade", "Submit Upgrade", "Submit Downgrade", "About", "Save Settings")

DAY_MS = 86_400_000

# Users and songs that are compared with each other at once.
USER_BLOCK = 1024
SONG_BLOCK = 4096


def _page_col(page: str) -> str:
    return "share_" + page.lower().replace(" ", "_")


def user_events(log: DataFrame) -> DataFrame:
    """Distinct events of identified users."""
    return (log.filter(is_digits("userId")).select(*EVENT_FIELDS).distinct()
            .withColumn("user_id", digits_to_long("userId")))


def behaviour_features(events: DataFrame) -> DataFrame:
    """One row per user: activity volume, page shares, level share and tenure."""
    def is_page(p):
        return (F.col("page") == p).cast("double")
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.countDistinct("sessionId").cast("double").alias("sessions"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        ((F.max("ts") - F.min("ts")) / DAY_MS).alias("active_days"),
        ((F.min("ts") - F.min("registration")) / DAY_MS).alias("days_registered_before"),
        *[F.avg(is_page(p)).alias(_page_col(p)) for p in BEHAVIOUR_PAGES])
    days = F.col("active_days") + 1
    return (agg.withColumns({"events_per_session": F.col("events") / F.col("sessions"),
                             "events_per_day": F.col("events") / days, "sessions_per_day": F.col("sessions") / days})
            .na.fill(0.0))


FEATURES = (["events", "sessions", "paid_share", "active_days", "days_registered_before",
             "events_per_session"] + [_page_col(p) for p in BEHAVIOUR_PAGES])
# A cancellation ends a user's history, so totals and its length would give the
# answer away. Rates and shares compare users however long they were seen.
CHURN_FEATURES = ([f for f in FEATURES if f not in ("events", "sessions", "active_days")]
                  + ["events_per_day", "sessions_per_day"])


# --------------------------------------------------------------------------
# Churn
# --------------------------------------------------------------------------

def churn_training_set(log: DataFrame) -> DataFrame:
    """Per-user features from events before the user's first cancellation, and the label.

    Cancellation pages, the cancelled state and everything from the first
    cancellation on are excluded, so the features cannot see the answer. Events
    without a timestamp count for the label only.
    """
    # Written once: labels and features both read it.
    ev = user_events(log).checkpoint()
    cancels = F.coalesce(F.col("page") == CHURN_PAGE, F.lit(False))
    labelled = ev.groupBy("user_id").agg(F.max(cancels).alias("churned"),
                                         F.min(F.when(cancels, F.col("ts"))).alias("_cancel_ts"))
    usable = (ev.filter(F.col("ts").isNotNull()).join(labelled, "user_id")
              .filter(F.col("_cancel_ts").isNull() | (F.col("ts") < F.col("_cancel_ts")))
              .filter(~F.col("page").isin(*CANCEL_PAGES))
              .filter(F.coalesce(F.col("auth") != CANCELLED_AUTH, F.lit(True))))
    feats = behaviour_features(usable)
    return (labelled.drop("_cancel_ts").join(feats, "user_id", "left")
            .na.fill(0.0, list(dict.fromkeys(FEATURES + CHURN_FEATURES))))


def stratified_holdout(df: DataFrame, label: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Mark a seeded random ``fraction`` of rows within each label value.

    Each row gets a seeded hash in [0, 1); the per-label threshold is the
    hash's ``fraction`` quantile, computed by a distributed aggregate, so the
    share is met within each label without ordering a whole label group.
    A label with a single row cannot be split and is refused.
    """
    u = (F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0)
    scored = df.withColumn("_u", u)
    cut = scored.groupBy(label).agg(F.percentile_approx("_u", fraction, 100_000).alias("_cut"),
                                    F.count(F.lit(1)).alias("_n"))
    alone = cut.filter("_n = 1").first()
    if alone:
        raise ValueError(f"only one row has {label} = {alone[label]}: nothing can be held out")
    return scored.join(cut, label).withColumn("holdout", F.col("_u") <= F.col("_cut")).drop("_u", "_cut", "_n")


def fit_churn_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on standardised features, classes weighted to balance."""
    pos = F.avg(F.col("churned").cast("double"))
    share = train.agg(pos.alias("p")).first()["p"] or 0.5
    weighted = train.withColumn("label", F.col("churned").cast("double")).withColumn(
        "weight", F.when(F.col("churned"), 0.5 / max(share, 1e-6))
        .otherwise(0.5 / max(1 - share, 1e-6)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.1, elasticNetParam=0.0, maxIter=100),
    ])
    return pipe.fit(weighted)


def predict_churn(spark: SparkSession, root: str, model_dir: str | None = None,
                  seed: int = 42) -> DataFrame:
    """Score every user's churn probability; fit on 70%, evaluate on a 30% holdout.

    Saves the fitted pipeline, its feature list and the holdout area under
    the ROC curve under ``model_dir``.
    """
    model_dir = model_dir or scratch_path(spark, "churn_model")
    data = stratified_holdout(churn_training_set(read_raw(spark, root, "activity_log")),
                              "churned", 0.3, seed).checkpoint()
    model = fit_churn_model(data.filter(~F.col("holdout")))
    scored = model.transform(data.withColumn("label", F.col("churned").cast("double"))) \
        .withColumn("churn_probability", vector_to_array("probability")[1])
    holdout = scored.filter(F.col("holdout"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(holdout)
    model.write().overwrite().save(path_join(model_dir, "pipeline"))
    fs.write_text(spark, path_join(model_dir, "model.json"),
                  json.dumps({"features": CHURN_FEATURES, "holdout_auc": auc, "seed": seed}))
    return scored.select("user_id", "churned", "churn_probability", "holdout")


# --------------------------------------------------------------------------
# Recommendations
# --------------------------------------------------------------------------

def play_counts(fact: DataFrame) -> DataFrame:
    """(user_id, song_id, plays) over resolved plays of identified users."""
    return (fact.filter(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays")))


def _indexed(df: DataFrame, key: str, out: str) -> DataFrame:
    keys = df.select(key).distinct()
    return dense_sequence(keys, [F.col(key).asc()], out, offset=-1).withColumn(out, F.col(out).cast("int"))


def _blocks(vectors: DataFrame, key: str, size: int) -> DataFrame:
    """``<key>_ids`` and ``<key>_vectors`` of up to ``size`` consecutive keys in each row, in key order."""
    rows = F.sort_array(F.collect_list(F.struct(key, "vector")))
    return (vectors.groupBy(F.floor(F.col(key) / size).alias("_block")).agg(rows.alias("rows"))
            .select(F.col(f"rows.{key}").alias(f"{key}_ids"), F.col("rows.vector").alias(f"{key}_vectors")))


def best_of_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest scores of each row, greatest first; the smaller column wins among equals.

    Only scores that reach a row's k-th greatest are put in order, not all of them.
    """
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= least)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def _best_of_blocks(k: int):
    """For rows of a user block and a song block: each user's ``k`` best songs of the block."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for users, mine, songs, theirs in zip(batch["u_ids"], batch["u_vectors"], batch["s_ids"], batch["s_vectors"]):
                scores = np.stack(mine) @ np.stack(theirs).T
                rows, columns = best_of_rows(scores, k)
                yield pd.DataFrame({"u": users[rows], "s": songs[columns], "score": scores[rows, columns]})
    return best


def recommend(counts: DataFrame, k: int = 10, rank: int = 8,
              max_iter: int = 15, reg: float = 0.1, alpha: float = 5.0,
              popularity_weight: float = 1.0, seed: int = 42) -> DataFrame:
    """Top-k songs per user by implicit-feedback ALS and popularity, out of all songs.

    A score is the ALS rating plus ``popularity_weight`` times the song's log
    play count scaled to [0, 1], so personal taste reorders the songs many
    people play rather than surfacing rarely played ones.  The popularity term
    is one more element of each song's factor vector, and a 1 of each user's,
    so every song is compared by its final score.
    """
    # Written once: the indexes, the model and the result all read it.
    counts = counts.checkpoint()
    users = _indexed(counts, "user_id", "u")
    songs = _indexed(counts, "song_id", "s")
    ratings = counts.join(users, "user_id").join(songs, "song_id")
    als = ALS(userCol="u", itemCol="s", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
              nonnegative=True)
    model = als.fit(ratings)
    popularity = ratings.groupBy("s").agg(F.sum("plays").alias("_n"))
    largest = popularity.agg(F.max("_n")).first()[0] or 1  # one number
    liked = popularity_weight * F.log1p("_n") / F.log1p(F.lit(largest))
    factors = F.col("features").cast("array<double>")
    user_vectors = model.userFactors.select(F.col("id").alias("u"), F.array_append(factors, F.lit(1.0)).alias("vector"))
    song_vectors = (model.itemFactors.withColumnRenamed("id", "s").join(popularity, "s")
                    .select("s", F.array_append(factors, liked).alias("vector")))
    # Blocks are few bytes but much work, so they are dealt over all cores; a broadcast would leave them where the other side lies.
    tasks = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * counts.sparkSession.sparkContext.defaultParallelism)
    scored = (_blocks(user_vectors, "u", USER_BLOCK).repartition(tasks, "u_ids").hint("shuffle_replicate_nl")
              .crossJoin(_blocks(song_vectors, "s", SONG_BLOCK))
              .mapInPandas(_best_of_blocks(k), "u int, s int, score double"))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("u").orderBy(F.desc("score"), F.asc("s"))))
    played = counts.select("user_id", "song_id", F.lit(True).alias("already_played"))
    return (ranked.filter(F.col("rank") <= k).join(users, "u").join(songs, "s")
            .join(played, ["user_id", "song_id"], "left")
            .select("user_id", "rank", "song_id", "score",
                    F.coalesce("already_played", F.lit(False)).alias("already_played")))


def recommend_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    fact = star.fact_songplays(read_raw(spark, root, "activity_log"),
                               read_raw(spark, root, "song_catalog"))
    return recommend(play_counts(fact), k)


# --------------------------------------------------------------------------
# Segments
# --------------------------------------------------------------------------

def fit_segments(features: DataFrame, k: int = 4, seed: int = 42) -> PipelineModel:
    """k-means over standardised behaviour features."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    return pipe.fit(features)


def segment_users(features: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Each user's segment (``segment``) and standardised feature vector."""
    return fit_segments(features, k, seed).transform(features)


def cluster_listeners(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    feats = behaviour_features(user_events(read_raw(spark, root, "activity_log")).filter("ts is not null")).checkpoint()
    seg = segment_users(feats, k)
    return seg.select("user_id", "segment", "events", "sessions", "paid_share",
                      "share_nextsong", "share_thumbs_up", "share_thumbs_down", "share_roll_advert")
