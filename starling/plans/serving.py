"""Query-shaped serving tables and the lookups they answer.

Each table is keyed for one question (what played at a session position,
a user's playlist in a session, who listened to a song).  Rows sharing a
key follow last-write-wins by an explicit order, since Spark rows have no
arrival order.  Tables are written range-clustered on their leading key
and sorted by the clustering columns, so a lookup's filter is pushed into
the Parquet scan and file statistics skip everything but the key's range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starling.functions.columns import digits_to_long, is_digits
from starling.operators.keyed import last_per_key
from starling.plans.star import PLAY_PAGE
from starling.session import scratch_path
from starling.sinks import tables
from starling.sinks.files import clustered, read_quoted_csv, write_quoted_csv
from starling.sources.raw import read_raw

# NULL sorts lowest inside a struct, so a missing ts never wins last-write-wins.
_NULL_LOWEST = "ts"


def _named_artist_rows(log: DataFrame) -> DataFrame:
    return log.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))


def plays_by_session(log: DataFrame) -> DataFrame:
    """(session_id, item_in_session) -> artist, song_title, song_length."""
    src = _named_artist_rows(log)
    picked = last_per_key(src, [F.col("sessionId").alias("session_id"),
                                F.col("itemInSession").alias("item_in_session")],
                          [_NULL_LOWEST, "userId", "log_file", "artist", "song", "length"],
                          ["artist", "song", "length"])
    return picked.select("session_id", "item_in_session", "artist",
                         F.col("song").alias("song_title"), F.col("length").alias("song_length"))


def plays_by_user_session(log: DataFrame) -> DataFrame:
    """(user_id, session_id, item_in_session) -> artist, song_title, names."""
    src = _named_artist_rows(log).filter(is_digits("userId"))
    picked = last_per_key(src, [digits_to_long("userId").alias("user_id"),
                                F.col("sessionId").alias("session_id"),
                                F.col("itemInSession").alias("item_in_session")],
                          [_NULL_LOWEST, "log_file", "artist", "song", "firstName", "lastName"],
                          ["artist", "song", "firstName", "lastName"])
    return picked.select("user_id", "session_id", "item_in_session", "artist",
                         F.col("song").alias("song_title"),
                         F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))


def listeners_by_song(log: DataFrame) -> DataFrame:
    """(song, user_id) -> first_name, last_name; repeat plays collapse."""
    src = _named_artist_rows(log).filter(is_digits("userId"))
    picked = last_per_key(src, ["song", digits_to_long("userId").alias("user_id")],
                          [_NULL_LOWEST, "log_file", "firstName", "lastName"],
                          ["firstName", "lastName"])
    return picked.select("song", "user_id", F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"))


def session_item(by_session: DataFrame, session_id: int | None = None,
                 item_in_session: int | None = None) -> DataFrame:
    """The song at one session position.

    Without a session the smallest that fits is taken, without a position the first one.
    """
    rows = by_session
    if session_id is not None:
        rows = rows.filter(F.col("session_id") == session_id)
    if item_in_session is not None:
        rows = rows.filter(F.col("item_in_session") == item_in_session)
    return rows.orderBy("session_id", "item_in_session").limit(1).select("artist", "song_title", "song_length")


def user_session_playlist(by_user_session: DataFrame, user_id: int | None = None,
                          session_id: int | None = None) -> DataFrame:
    """One user's songs in one session, in play order.

    Default: the user with the most rows, then that user's busiest session
    (ties to the smallest ids), chosen by aggregates and one-row joins.
    """
    t = by_user_session
    if user_id is None:
        user = (t.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc("user_id")).limit(1).select("user_id"))
        t = t.join(user, "user_id", "left_semi")
    else:
        t = t.filter(F.col("user_id") == user_id)
    if session_id is None:
        sess = (t.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc("session_id")).limit(1).select("session_id"))
        t = t.join(sess, "session_id", "left_semi")
    else:
        t = t.filter(F.col("session_id") == session_id)
    return t.select("item_in_session", "artist", "song_title", "first_name", "last_name") \
        .orderBy("item_in_session")


def song_listeners(by_song: DataFrame, log: DataFrame, title: str | None = None) -> DataFrame:
    """Every user who listened to a title, once each (default: the most played title)."""
    if title is None:
        plays = (log.filter((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull())
                 .drop("log_file").distinct().filter(F.col("song").isNotNull()))
        chosen = (plays.groupBy("song").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), F.asc("song")).limit(1).select("song"))
        rows = by_song.join(chosen, "song", "left_semi")
    else:
        rows = by_song.filter(F.col("song") == title)
    return rows.select("user_id", "first_name", "last_name")


FLAT_EVENT_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("item_in_session", T.IntegerType()),
    T.StructField("last_name", T.StringType()), T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("session_id", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("user_id", T.StringType()),
])


def flatten_events(log: DataFrame) -> DataFrame:
    """The eleven-column event rows that name an artist, repeats kept."""
    return _named_artist_rows(log).select(
        "artist", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").alias("item_in_session"), F.col("lastName").alias("last_name"),
        "length", "level", "location", F.col("sessionId").alias("session_id"), "song",
        F.col("userId").alias("user_id"))


# --------------------------------------------------------------------------
# Jobs: build, write clustered, read back
# --------------------------------------------------------------------------

def _publish_clustered(df: DataFrame, table: str, cluster_by, sort_by) -> DataFrame:
    spark = df.sparkSession
    tables.publish(clustered(df, cluster_by, sort_by), table)
    return tables.read_current(spark, table)


def run_plays_by_session(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "plays_by_session")
    return _publish_clustered(plays_by_session(read_raw(spark, root, "activity_log")), out,
                              ["session_id"], ["item_in_session"])


def run_plays_by_user_session(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "plays_by_user_session")
    return _publish_clustered(plays_by_user_session(read_raw(spark, root, "activity_log")), out,
                              ["user_id", "session_id"], ["item_in_session"])


def run_listeners_by_song(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "listeners_by_song")
    return _publish_clustered(listeners_by_song(read_raw(spark, root, "activity_log")), out,
                              ["song", "user_id"], [])


def run_session_item(spark: SparkSession, root: str, session_id: int | None = None,
                     item_in_session: int | None = None) -> DataFrame:
    return session_item(run_plays_by_session(spark, root), session_id, item_in_session)


def run_user_session_playlist(spark: SparkSession, root: str, user_id: int | None = None,
                              session_id: int | None = None) -> DataFrame:
    return user_session_playlist(run_plays_by_user_session(spark, root), user_id, session_id)


def run_song_listeners(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    return song_listeners(run_listeners_by_song(spark, root), read_raw(spark, root, "activity_log"),
                          title)


def run_flatten_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the flattened events as one quoted CSV file and read it back."""
    out = out or scratch_path(spark, "event_datafile")
    written = write_quoted_csv(flatten_events(read_raw(spark, root, "activity_log")), out)
    return read_quoted_csv(spark, written, FLAT_EVENT_SCHEMA)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_NAMED = "artist IS NOT NULL AND artist <> ''"

PLAYS_BY_SESSION_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song AS song_title,
       length AS song_length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY
    ts DESC NULLS LAST, userId DESC NULLS LAST, log_file DESC NULLS LAST, artist DESC NULLS LAST,
    song DESC NULLS LAST, length DESC NULLS LAST) AS rn
  FROM activity_log WHERE {_NAMED}) WHERE rn = 1
"""

PLAYS_BY_USER_SESSION_SQL = f"""
SELECT user_id, sessionId AS session_id, itemInSession AS item_in_session, artist,
       song AS song_title, firstName AS first_name, lastName AS last_name FROM (
  SELECT *, TRY_CAST(userId AS BIGINT) AS user_id,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT), sessionId, itemInSession
           ORDER BY ts DESC NULLS LAST, log_file DESC NULLS LAST, artist DESC NULLS LAST,
           song DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
  FROM activity_log WHERE {_NAMED} AND regexp_full_match(userId, '[0-9]+')) WHERE rn = 1
"""

LISTENERS_BY_SONG_SQL = f"""
SELECT song, user_id, firstName AS first_name, lastName AS last_name FROM (
  SELECT *, TRY_CAST(userId AS BIGINT) AS user_id,
         row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT)
           ORDER BY ts DESC NULLS LAST, log_file DESC NULLS LAST, firstName DESC NULLS LAST,
           lastName DESC NULLS LAST) AS rn
  FROM activity_log WHERE {_NAMED} AND regexp_full_match(userId, '[0-9]+')) WHERE rn = 1
"""

SESSION_ITEM_SQL = f"""
WITH t AS ({PLAYS_BY_SESSION_SQL})
SELECT artist, song_title, song_length FROM t ORDER BY session_id, item_in_session LIMIT 1
"""

USER_SESSION_PLAYLIST_SQL = f"""
WITH t AS ({PLAYS_BY_USER_SESSION_SQL}),
u AS (SELECT user_id FROM t GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1),
s AS (SELECT session_id FROM t WHERE user_id = (SELECT user_id FROM u) GROUP BY 1
      ORDER BY count(*) DESC, session_id LIMIT 1)
SELECT item_in_session, artist, song_title, first_name, last_name FROM t
WHERE user_id = (SELECT user_id FROM u) AND session_id = (SELECT session_id FROM s)
ORDER BY item_in_session
"""

SONG_LISTENERS_SQL = f"""
WITH t AS ({LISTENERS_BY_SONG_SQL}),
plays AS (SELECT DISTINCT * EXCLUDE (log_file) FROM activity_log
          WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL),
chosen AS (SELECT song FROM plays GROUP BY 1 ORDER BY count(*) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM t WHERE song = (SELECT song FROM chosen)
"""

FLATTEN_EVENTS_SQL = f"""
SELECT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, sessionId AS session_id, song,
       userId AS user_id
FROM activity_log WHERE {_NAMED}
"""
