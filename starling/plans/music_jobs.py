"""Music jobs: each reads the raw landing folder and returns one report.

Every function takes the session and the landing folder ``root`` (holding
``activity_log.parquet`` and ``song_catalog.parquet``) plus the report's
parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.columns import digits_to_long
from starling.plans import music_reports as R
from starling.plans import activity as A
from starling.plans import star
from starling.plans.published import published
from starling.session import path_join, scratch_path
from starling.sinks import fs
from starling.sources.raw import read_raw


def _log(spark, root):
    return read_raw(spark, root, "activity_log")


def _catalog(spark, root):
    return read_raw(spark, root, "song_catalog")


def _fact(spark, root):
    return star.fact_songplays(_log(spark, root), _catalog(spark, root))


def fact_songplays(spark: SparkSession, root: str, out: str | None = None, rule: str = "exact",
                   every_match: bool = False) -> DataFrame:
    """Write the song-play fact partitioned by year and month; report match counts.

    ``rule`` says when a length agrees with a duration (:func:`compare_match_rules`
    shows what each finds), ``every_match`` keeps all songs that match a play.
    """
    out = out or scratch_path(spark, "songplays")
    fact = star.fact_songplays(_log(spark, root), _catalog(spark, root), rule=rule, every_match=every_match)
    fact = published(fact, "songplays", out, partition_by=["year", "month"])
    row = fact.agg(F.count_if(F.col("song_id").isNotNull()).alias("matched"),
                   F.count_if(F.col("song_id").isNull()).alias("unmatched")).first()
    fs.write_text(spark, path_join(out, "_metrics.json"), json.dumps(
        {"matched_plays": row["matched"], "unmatched_plays": row["unmatched"]}))
    return fact


def dim_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(star.dim_users(_log(spark, root)), "users", out)


def dim_songs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write songs partitioned by year and artist (one folder per artist and year)."""
    return published(star.dim_songs(_catalog(spark, root)), "songs", out,
                     partition_by=["year", "artist_id"], small_folders=True)


def dim_artists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(star.dim_artists(_catalog(spark, root)), "artists", out)


def dim_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(star.dim_time(_log(spark, root)), "time", out, partition_by=["year", "month"])


def top_songs(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return R.top_songs(_fact(spark, root), _catalog(spark, root), k)


def top_songs_in_year(spark: SparkSession, root: str, year: int = 2022, k: int = 5) -> DataFrame:
    return R.top_songs_in_period(_log(spark, root), _catalog(spark, root), year, None, k)


def top_songs_in_month(spark: SparkSession, root: str, year: int = 2022, month: int = 11,
                       k: int = 5) -> DataFrame:
    return R.top_songs_in_period(_log(spark, root), _catalog(spark, root), year, month, k)


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return R.top_artists(_fact(spark, root), _catalog(spark, root), k)


def plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    return R.plays_by_level(_fact(spark, root))


def paid_plays_by_location(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    # A play is one fact, whether or not it has a song.
    facts = star.play_facts(log, {"user_id": digits_to_long("userId"), "location": F.col("location")})
    return R.paid_plays_by_location(facts, star.dim_users(log))


def matched_plays(spark: SparkSession, root: str) -> DataFrame:
    return R.matched_plays(_fact(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    return R.unmatched_plays(_fact(spark, root))


def plays_by_song_artist(spark: SparkSession, root: str) -> DataFrame:
    return R.plays_by_song_artist(_fact(spark, root))


def users_by_id(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    return R.users_by_id(star.dim_users(_log(spark, root)), ids)


def session_songs(spark: SparkSession, root: str, session_id: int | None = None) -> DataFrame:
    log, catalog = _log(spark, root), _catalog(spark, root)
    return R.session_songs(star.fact_songplays(log, catalog), star.dim_users(log), catalog,
                           session_id)


def song_listens(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    log, catalog = _log(spark, root), _catalog(spark, root)
    return R.song_listens(star.fact_songplays(log, catalog), star.dim_users(log), catalog, title)


def changed_users(spark: SparkSession, root: str) -> DataFrame:
    return R.changed_users(_log(spark, root))


def hourly_play_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_play_profile(_fact(spark, root))


def compare_match_rules(spark: SparkSession, root: str) -> DataFrame:
    return R.compare_match_rules(_log(spark, root), _catalog(spark, root))


def song_approval(spark: SparkSession, root: str) -> DataFrame:
    return A.song_approval(_log(spark, root))


def listener_churn_drivers(spark: SparkSession, root: str) -> DataFrame:
    return A.listener_churn_drivers(_log(spark, root))


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_listeners_per_song(_fact(spark, root))


# ---- activity reports -----------------------------------------------------

def session_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.session_stats(_log(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.user_activity_summary(_log(spark, root))


def level_change_events(spark: SparkSession, root: str) -> DataFrame:
    return A.level_change_events(_log(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_session_length_quantiles(_log(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_active_users(_log(spark, root))


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    return A.source_manifest(_log(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_retention(_log(spark, root))


def ad_exposure_before_upgrade(spark: SparkSession, root: str) -> DataFrame:
    return A.ad_exposure_before_upgrade(_log(spark, root))
