"""Analytical reports over the song-play star schema.

Each report is a pure function of the fact and dimension DataFrames (or of
the raw inputs they derive from).  The values a report is about (k, year,
month, session, title) are parameters; where a parameter has a
data-driven default (the busiest session, the most played title), the
default is chosen inside the plan with an aggregate and a one-row join,
never by pulling values to the driver.

Top-k reports aggregate the fact first and keep k rows before joining the
song and artist dimensions, so the joins handle k rows; the fact itself is
referenced once, so its scan, de-duplication and catalog match run once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from starling.functions.columns import epoch_millis_of
from starling.plans.star import (DURATION_RULES, STAR_CTES_SQL, dim_artists, dim_songs, dim_users,
                                 fact_songplays, plays, user_plays)


def _top_k_song_rows(counts: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """Attach title, duration and artist name to the k best (song_id, number_of_plays)."""
    top = counts.orderBy(F.desc("number_of_plays"), F.asc("song_id")).limit(k)
    return (top.join(dim_songs(catalog), "song_id", "left")
            .join(dim_artists(catalog).select("artist_id", "artist_name"), "artist_id", "left"))


def top_songs(fact: DataFrame, catalog: DataFrame, k: int = 15) -> DataFrame:
    """The k most played songs; ties go to the smaller song_id."""
    counts = (fact.filter(F.col("song_id").isNotNull())
              .groupBy("song_id").agg(F.count(F.lit(1)).alias("number_of_plays")))
    return _top_k_song_rows(counts, catalog, k).select(
        "song_id", "song_title", "artist_name", "song_duration", "number_of_plays")


def _ts_range(year: int, month: int | None = None):
    if month is None:
        lo, hi = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    else:
        lo = _dt.date(year, month, 1)
        hi = _dt.date(year + (month == 12), month % 12 + 1, 1)
    return (F.col("ts") >= epoch_millis_of(lo)) & (F.col("ts") < epoch_millis_of(hi))


def top_songs_in_period(log: DataFrame, catalog: DataFrame, year: int, month: int | None = None,
                        k: int = 5) -> DataFrame:
    """Top-k songs among plays whose UTC start time falls in the year (and month).

    The period becomes a range on the raw epoch column, so the Parquet scan
    skips row groups outside it before any de-duplication or join.
    """
    fact = fact_songplays(log, catalog, extra_filter=_ts_range(year, month))
    counts = (fact.filter(F.col("song_id").isNotNull())
              .groupBy("song_id").agg(F.count(F.lit(1)).alias("number_of_plays")))
    rows = _top_k_song_rows(counts, catalog, k).withColumn("year", F.lit(year))
    cols = ["song_id", "song_title", "artist_name", "year"]
    if month is not None:
        rows = rows.withColumn("month", F.lit(month))
        cols.append("month")
    return rows.select(*cols, "number_of_plays")


def top_artists(fact: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artists with their distinct listeners; ties to the smaller id."""
    counts = (fact.filter(F.col("artist_id").isNotNull()).groupBy("artist_id")
              .agg(F.count(F.lit(1)).alias("number_of_plays"),
                   F.countDistinct("user_id").alias("listeners")))
    top = counts.orderBy(F.desc("number_of_plays"), F.asc("artist_id")).limit(k)
    return (top.join(dim_artists(catalog).select("artist_id", "artist_name"), "artist_id", "left")
            .select("artist_id", "artist_name", "number_of_plays", "listeners"))


def plays_by_level(fact: DataFrame) -> DataFrame:
    """Plays and distinct users per level at the time of play (NULL is a group)."""
    return fact.groupBy("level").agg(F.count(F.lit(1)).alias("number_of_plays"),
                                     F.countDistinct("user_id").alias("users"))


def paid_plays_by_location(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays per location by users whose current level is paid (all their plays)."""
    paid = users.filter(F.col("level") == "paid").select("user_id")
    return (fact.join(paid, "user_id", "left_semi").groupBy("location")
            .agg(F.count(F.lit(1)).alias("number_of_plays"),
                 F.countDistinct("user_id").alias("users")))


def matched_plays(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def unmatched_plays(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("song_id").isNull() & F.col("artist_id").isNull())


def plays_by_song_artist(fact: DataFrame) -> DataFrame:
    return fact.groupBy("song_id", "artist_id").agg(F.count(F.lit(1)).alias("number_of_plays"))


def users_by_id(users: DataFrame, ids: list[int] | None = None, default_count: int = 5) -> DataFrame:
    """Users with the given ids; by default the five smallest ids."""
    if ids is None:
        chosen = users.select("user_id").orderBy("user_id").limit(default_count)
        return users.join(chosen, "user_id", "left_semi")
    return users.filter(F.col("user_id").isin(sorted(set(ids))))


def session_songs(fact: DataFrame, users: DataFrame, catalog: DataFrame,
                  session_id: int | None = None) -> DataFrame:
    """Who heard which resolved songs in one session (default: most matched plays)."""
    resolved = fact.filter(F.col("song_id").isNotNull())
    if session_id is None:
        chosen = (resolved.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), F.asc("session_id")).limit(1).select("session_id"))
        rows = resolved.join(chosen, "session_id", "left_semi")
    else:
        rows = resolved.filter(F.col("session_id") == session_id)
    songs = dim_songs(catalog)
    return (rows.join(users.select("user_id", "first_name", "last_name"), "user_id")
            .join(songs.select("song_id", "song_title", "song_duration"), "song_id")
            .select("songplay_id", "first_name", "last_name", "song_title", "song_duration"))


def song_listens(fact: DataFrame, users: DataFrame, catalog: DataFrame,
                 title: str | None = None) -> DataFrame:
    """One row per play of a title by a known user (default: the most played title)."""
    songs = dim_songs(catalog).select("song_id", "song_title")
    resolved = fact.filter(F.col("song_id").isNotNull()).join(songs, "song_id")
    if title is None:
        chosen = (resolved.groupBy("song_title").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), F.asc("song_title")).limit(1).select("song_title"))
        rows = resolved.join(chosen, "song_title", "left_semi")
    else:
        rows = resolved.filter(F.col("song_title") == title)
    return (rows.join(users.select("user_id", "first_name", "last_name"), "user_id")
            .select("songplay_id", "first_name", "last_name"))


def changed_users(log: DataFrame) -> DataFrame:
    """Users whose plays carry two or more levels, with their current level."""
    up = user_plays(log)
    seen = (up.groupBy("user_id").agg(F.countDistinct("level").cast("int").alias("levels_seen"))
            .filter(F.col("levels_seen") >= 2))
    current = dim_users(log).select("user_id", F.col("level").alias("current_level"))
    return seen.join(current, "user_id", "left").select("user_id", "levels_seen", "current_level")


def hourly_play_profile(fact: DataFrame) -> DataFrame:
    """Plays and listeners per weekday (Sunday=1) and UTC hour.

    Every fact start time is a row of the time dimension, so the weekday and
    hour are computed from ``start_time`` directly instead of joining the
    (fact-sized) time table.
    """
    return (fact.groupBy(F.dayofweek("start_time").alias("weekday"),
                         F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("number_of_plays"),
                 F.countDistinct("user_id").alias("users")))


def approx_listeners_per_song(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per resolved song from mergeable HLL sketches.

    ``lg_config_k`` = 14 gives a relative standard error near 0.8%; small
    counts are held exactly by the sketch's coupon list.
    """
    rows = fact.filter(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("listeners"),
        F.count(F.lit(1)).alias("plays"))


def compare_match_rules(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays that find a song under each duration rule, and the fact's size if all matches were kept.

    Plays are counted per (song, artist, length) first, so the join meets each
    combination once however often it was played. All rules share one
    equi-join: both sides carry a row for each rule with the length as it sees it.
    """
    def under_each_rule(seconds: str) -> F.Column:
        return F.inline(F.array(*[F.struct(F.lit(name).alias("duration_rule"), change(F.col(seconds)).alias("seconds"))
                                  for name, change in DURATION_RULES.items()]))

    key = ["duration_rule", "song", "artist", "seconds"]
    played = (plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
              .select("song", "artist", "n", under_each_rule("length")))
    songs = (catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", under_each_rule("duration"))
             .distinct().groupBy(*key).agg(F.count("song_id").alias("songs")))
    return played.join(songs, key, "left").groupBy("duration_rule").agg(
        F.sum("n").alias("plays"), F.coalesce(F.sum(F.when(F.col("songs") > 0, F.col("n"))), F.lit(0)).alias("matched_plays"),
        F.sum(F.col("n") * F.greatest(F.col("songs"), F.lit(1))).alias("fact_rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) with the default parameters.
# --------------------------------------------------------------------------

_W = f"WITH {STAR_CTES_SQL}"

TOP_SONGS_SQL = _W + """,
counts AS (SELECT song_id, count(*) AS number_of_plays FROM fact WHERE song_id IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM counts ORDER BY number_of_plays DESC, song_id LIMIT 15)
SELECT t.song_id, s.song_title, a.artist_name, s.song_duration, t.number_of_plays
FROM top t LEFT JOIN dim_songs s USING (song_id) LEFT JOIN dim_artists a ON a.artist_id = s.artist_id
"""

TOP_SONGS_IN_YEAR_SQL = _W + """,
counts AS (SELECT song_id, count(*) AS number_of_plays FROM fact
           WHERE song_id IS NOT NULL AND year = 2022 GROUP BY 1),
top AS (SELECT * FROM counts ORDER BY number_of_plays DESC, song_id LIMIT 5)
SELECT t.song_id, s.song_title, a.artist_name, 2022 AS year, t.number_of_plays
FROM top t LEFT JOIN dim_songs s USING (song_id) LEFT JOIN dim_artists a ON a.artist_id = s.artist_id
"""

TOP_SONGS_IN_MONTH_SQL = _W + """,
counts AS (SELECT song_id, count(*) AS number_of_plays FROM fact
           WHERE song_id IS NOT NULL AND year = 2022 AND month = 11 GROUP BY 1),
top AS (SELECT * FROM counts ORDER BY number_of_plays DESC, song_id LIMIT 5)
SELECT t.song_id, s.song_title, a.artist_name, 2022 AS year, 11 AS month, t.number_of_plays
FROM top t LEFT JOIN dim_songs s USING (song_id) LEFT JOIN dim_artists a ON a.artist_id = s.artist_id
"""

TOP_ARTISTS_SQL = _W + """,
counts AS (SELECT artist_id, count(*) AS number_of_plays, count(DISTINCT user_id) AS listeners
           FROM fact WHERE artist_id IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM counts ORDER BY number_of_plays DESC, artist_id LIMIT 10)
SELECT t.artist_id, a.artist_name, t.number_of_plays, t.listeners
FROM top t LEFT JOIN dim_artists a USING (artist_id)
"""

PLAYS_BY_LEVEL_SQL = _W + """
SELECT level, count(*) AS number_of_plays, count(DISTINCT user_id) AS users FROM fact GROUP BY 1
"""

PAID_PLAYS_BY_LOCATION_SQL = _W + """
SELECT location, count(*) AS number_of_plays, count(DISTINCT user_id) AS users FROM fact
WHERE user_id IN (SELECT user_id FROM dim_users WHERE level = 'paid') GROUP BY 1
"""

MATCHED_PLAYS_SQL = _W + "SELECT * FROM fact WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"
UNMATCHED_PLAYS_SQL = _W + "SELECT * FROM fact WHERE song_id IS NULL AND artist_id IS NULL"
PLAYS_BY_SONG_ARTIST_SQL = _W + """
SELECT song_id, artist_id, count(*) AS number_of_plays FROM fact GROUP BY 1, 2
"""
USERS_BY_ID_SQL = _W + """
SELECT * FROM dim_users WHERE user_id IN (SELECT user_id FROM dim_users ORDER BY user_id LIMIT 5)
"""
SESSION_SONGS_SQL = _W + """,
chosen AS (SELECT session_id FROM fact WHERE song_id IS NOT NULL GROUP BY 1
           ORDER BY count(*) DESC, session_id LIMIT 1)
SELECT f.songplay_id, u.first_name, u.last_name, s.song_title, s.song_duration
FROM fact f JOIN dim_users u USING (user_id) JOIN dim_songs s USING (song_id)
WHERE f.session_id = (SELECT session_id FROM chosen)
"""
SONG_LISTENS_SQL = _W + """,
resolved AS (SELECT f.*, s.song_title FROM fact f JOIN dim_songs s USING (song_id)),
chosen AS (SELECT song_title FROM resolved GROUP BY 1 ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT r.songplay_id, u.first_name, u.last_name FROM resolved r JOIN dim_users u USING (user_id)
WHERE r.song_title = (SELECT song_title FROM chosen)
"""
CHANGED_USERS_SQL = _W + """
SELECT p.user_id, CAST(count(DISTINCT p.level) AS INTEGER) AS levels_seen, u.level AS current_level
FROM user_plays p LEFT JOIN dim_users u USING (user_id)
GROUP BY p.user_id, u.level HAVING count(DISTINCT p.level) >= 2
"""
HOURLY_PLAY_PROFILE_SQL = _W + """
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS number_of_plays, count(DISTINCT user_id) AS users
FROM fact GROUP BY 1, 2
"""

COMPARE_MATCH_RULES_SQL = f"""
WITH {STAR_CTES_SQL},
rules AS (SELECT unnest(['exact', 'float32', 'whole_seconds']) AS duration_rule),
seen AS (SELECT *, row_number() OVER () AS play FROM plays),
found AS (
  SELECT duration_rule, play, count(DISTINCT c.song_id) AS songs
  FROM rules CROSS JOIN seen p LEFT JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist AND
    CASE duration_rule WHEN 'exact' THEN c.duration = p.length
                       WHEN 'float32' THEN CAST(c.duration AS FLOAT) = CAST(p.length AS FLOAT)
                       ELSE round(c.duration) = round(p.length) END
  GROUP BY 1, 2)
SELECT duration_rule, count(*) AS plays, count(*) FILTER (WHERE songs > 0) AS matched_plays,
       CAST(sum(greatest(songs, 1)) AS BIGINT) AS fact_rows
FROM found GROUP BY 1
"""
