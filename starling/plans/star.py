"""Star schema of song plays: staging, the four dimensions and the fact.

Inputs are the raw activity log (one row per app event, possibly delivered
twice or late) and the song catalog (one row per song file).  Each builder
is a pure ``DataFrame -> DataFrame`` function; the jobs in
:mod:`starling.plans.star_jobs` write and check the results.

The rules that define the tables:

* an event is identified by all of its fields except the delivery file, so
  a file delivered twice adds nothing;
* a user's level is the level of their newest play;
* a play matches catalog songs on exact (title, artist name, duration) and
  takes the smallest matching ``song_id``, so there is exactly one fact
  row per play;
* the fact key is an MD5 over every event field, stable across reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from starling.functions.columns import (calendar_parts, digits_to_long, epoch_millis_ntz,
                                        is_digits, row_key)
from starling.operators.keyed import first_per_key, last_per_key
from starling.schemas import ACTIVITY_LOG, EVENT_FIELDS, SONGPLAY_COLUMNS

PLAY_PAGE = "NextSong"

# (field, type) pairs that identify an event; the fact key hashes them.
EVENT_KEY_FIELDS = [(f.name, f.dataType.simpleString()) for f in ACTIVITY_LOG.fields
                    if f.name != "log_file"]


# --------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------

def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event; ``log_file`` becomes the smallest file it came in."""
    # Spark sorts the events to find the smallest text. The time comes first, as it tells most of them apart.
    fields = ["ts", *[c for c in EVENT_FIELDS if c != "ts"]]
    return log.groupBy(*fields).agg(F.min("log_file").alias("log_file")).select(*EVENT_FIELDS, "log_file")


def stage_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed staging rows and the quarantine of events without a timestamp."""
    return stage_distinct_events(distinct_events(log))


def stage_distinct_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split already-distinct raw events into typed staging rows and the quarantine."""
    typed = events.filter(F.col("ts").isNotNull()).select(
        epoch_millis_ntz("ts").alias("event_time"),
        digits_to_long("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "page", "level", "auth", "artist", "song", "length",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "location",
        F.col("userAgent").alias("user_agent"),
        epoch_millis_ntz(F.floor("registration")).alias("registration_time"),
        "method", "status", "log_file",
    )
    quarantine = events.filter(F.col("ts").isNull())
    return typed, quarantine


def stage_catalog(catalog: DataFrame) -> DataFrame:
    """One row per track file; a file listed twice is an exact copy and counts once."""
    cols = ["song_id", "title", "artist_id", "artist_name", "artist_location",
            "artist_latitude", "artist_longitude", "duration", "year", "num_songs", "track_file"]
    return first_per_key(catalog, ["track_file"], cols[:-1], cols[:-1]).select(*cols)


# --------------------------------------------------------------------------
# Plays
# --------------------------------------------------------------------------

def play_events(log: DataFrame) -> DataFrame:
    """Events of page ``NextSong`` with a timestamp, without the file."""
    return log.filter((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()).select(*EVENT_FIELDS)


def plays(log: DataFrame, extra_filter=None) -> DataFrame:
    """Distinct play events: a file delivered twice adds none."""
    return play_events(log if extra_filter is None else log.filter(extra_filter)).distinct()


def shared_plays(log: DataFrame) -> DataFrame:
    """Distinct plays written once to the checkpoint folder, for jobs that use them
    several times: later uses read the copy instead of de-duplicating the log again."""
    return plays(log).checkpoint(eager=True)


def user_plays(log: DataFrame, extra_filter=None) -> DataFrame:
    """Distinct plays of identified users (``userId`` all digits), with ``user_id``."""
    cond = is_digits("userId")
    if extra_filter is not None:
        cond = cond & extra_filter
    return plays(log, cond).withColumn("user_id", digits_to_long("userId"))


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id; its smallest track file supplies the values."""
    picked = first_per_key(catalog, ["song_id"], ["track_file", "title", "artist_id", "year", "duration"],
                           ["title", "artist_id", "year", "duration"])
    return picked.select("song_id", F.col("title").alias("song_title"), "artist_id", "year",
                         F.col("duration").alias("song_duration"))


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist_id, from its row with the smallest song_id, then track file."""
    values = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    picked = first_per_key(catalog, ["artist_id"], ["song_id", "track_file"] + values, values)
    return picked.select("artist_id", "artist_name",
                         F.col("artist_location").alias("location"),
                         F.col("artist_latitude").alias("latitude"),
                         F.col("artist_longitude").alias("longitude"))


USER_ORDER = ["ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level"]


def latest_user_rows(user_plays_df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per user, the fields of their newest play by (ts, sessionId, itemInSession)."""
    values = ["firstName", "lastName", "gender", "level"] + (extra or [])
    return last_per_key(user_plays_df, ["user_id"], USER_ORDER, list(dict.fromkeys(values)))


def dim_users(log: DataFrame) -> DataFrame:
    """Each user once, with names and the level of their newest play."""
    return users_from_plays(play_events(log))


def users_from_plays(play_rows: DataFrame) -> DataFrame:
    """The users dimension from play rows (repeats allowed)."""
    up = play_rows.filter(is_digits("userId")).withColumn("user_id", digits_to_long("userId"))
    latest = latest_user_rows(up)
    return latest.select("user_id", F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def dim_time(log: DataFrame, weekday: str = "sunday1") -> DataFrame:
    """Calendar parts of every distinct play start time (UTC, milliseconds kept)."""
    return time_from_plays(log.filter((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()),
                           weekday)


def time_from_plays(play_rows: DataFrame, weekday: str = "sunday1") -> DataFrame:
    """The time dimension from play rows (repeats allowed)."""
    starts = play_rows.select(epoch_millis_ntz("ts").alias("start_time")).distinct()
    parts = calendar_parts(F.col("start_time"), weekday)
    return starts.select("start_time", *[v.alias(k) for k, v in parts.items()])


# --------------------------------------------------------------------------
# Fact
# --------------------------------------------------------------------------

# When a play's length agrees with a song's duration: both are equal after this change.
# "float32" suits lengths that once passed through 32-bit numbers, "whole_seconds" rounded ones.
DURATION_RULES = {
    "exact": lambda seconds: seconds,
    "float32": lambda seconds: seconds.cast("float").cast("double"),
    "whole_seconds": lambda seconds: F.round(seconds),
}


def song_lookup(catalog: DataFrame, rule: str = "exact", every_match: bool = False) -> DataFrame:
    """(title, artist name, duration under ``rule``) -> smallest matching song_id and its artist_id.

    With ``every_match`` each matching song_id has a row of its own.
    """
    rows = catalog.withColumn("duration", DURATION_RULES[rule](F.col("duration")))
    key = ["title", "artist_name", "duration"]
    picked = first_per_key(rows, key + ["song_id"], ["track_file", "artist_id"], ["artist_id"]) if every_match \
        else first_per_key(rows, key, ["song_id", "track_file", "artist_id"], ["song_id", "artist_id"])
    return picked.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                         F.col("duration").alias("length"), "song_id", "artist_id")


def fact_from_plays(play_rows: DataFrame, catalog: DataFrame, rule: str = "exact",
                    every_match: bool = False) -> DataFrame:
    """Resolve distinct plays against the catalog and shape fact rows.

    ``rule`` is one of ``DURATION_RULES``. A play has one row, with the smallest
    song_id that matches, or with ``every_match`` one row for each.
    """
    keyed = (play_rows.withColumn("songplay_id", row_key(EVENT_KEY_FIELDS))
             .withColumn("length", DURATION_RULES[rule](F.col("length"))))
    lookup = song_lookup(catalog, rule, every_match)
    # Equi-join on three keys: Spark broadcasts the lookup when its measured
    # size allows and otherwise sort-merges; AQE splits a skewed (hot song) side.
    matched = keyed.join(lookup, ["song", "artist", "length"], "left")
    start = epoch_millis_ntz("ts")
    return matched.select(
        "songplay_id",
        start.alias("start_time"),
        digits_to_long("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    )


def play_facts(log: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Some facts of every distinct play, made from fields of the log, for reports that need no song.

    Repeats are found by 16 bytes that stand for all fields of an event, so that only
    these and ``columns`` are held in memory.
    """
    event = F.unhex(row_key(EVENT_KEY_FIELDS)).alias("_event")
    return play_events(log).select(event, *[c.alias(n) for n, c in columns.items()]).distinct().drop("_event")


def fact_songplays(log: DataFrame, catalog: DataFrame, extra_filter=None, rule: str = "exact",
                   every_match: bool = False) -> DataFrame:
    """One fact row per distinct play, with its resolved song and artist."""
    return fact_from_plays(plays(log, extra_filter), catalog, rule, every_match).select(*SONGPLAY_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the builders above, over the raw tables.
# --------------------------------------------------------------------------

def _duck_key(fields: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in fields:
        if dtype == "double":
            fraction = f"floor(({name} - floor({name})) * {1 << 60})"
            text = f"(CAST(floor({name}) AS BIGINT) || '.' || CAST({fraction} AS BIGINT))"
        elif dtype == "string":
            text = name
        else:
            text = f"CAST({name} AS VARCHAR)"
        parts.append(f"coalesce(replace(replace(CAST({text} AS VARCHAR), '\\', '\\\\'), '|', '\\|'), '\\N')")
    return "md5(concat_ws('|', " + ", ".join(parts) + "))"


# Common table expressions: distinct plays, the song lookup and the fact.
STAR_CTES_SQL = f"""
plays AS (
  SELECT DISTINCT * EXCLUDE (log_file) FROM activity_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
),
lookup AS (
  SELECT title, artist_name, duration, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration
                                 ORDER BY song_id, track_file) AS rn
    FROM song_catalog) WHERE rn = 1
),
fact AS (
  SELECT {_duck_key(EVENT_KEY_FIELDS)} AS songplay_id,
         epoch_ms(p.ts) AS start_time,
         CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS BIGINT) END AS user_id,
         p.level, l.song_id, l.artist_id, p.sessionId AS session_id, p.location,
         p.userAgent AS user_agent,
         CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year,
         CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
  FROM plays p LEFT JOIN lookup l
    ON l.title = p.song AND l.artist_name = p.artist AND l.duration = p.length
),
user_plays AS (
  SELECT *, TRY_CAST(userId AS BIGINT) AS user_id FROM plays
  WHERE regexp_full_match(userId, '[0-9]+')
),
dim_users AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
      firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
      level DESC NULLS LAST) AS rn
    FROM user_plays) WHERE rn = 1
),
dim_songs AS (
  SELECT song_id, title AS song_title, artist_id, year, duration AS song_duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY track_file, title, artist_id,
                                 year, duration) AS rn FROM song_catalog) WHERE rn = 1
),
dim_artists AS (
  SELECT artist_id, artist_name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id, track_file,
        artist_name NULLS FIRST, artist_location NULLS FIRST, artist_latitude NULLS FIRST,
        artist_longitude NULLS FIRST) AS rn
    FROM song_catalog) WHERE rn = 1
)
"""

FACT_SONGPLAYS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM fact"
DIM_USERS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_users"
DIM_SONGS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_songs"
DIM_ARTISTS_SQL = f"WITH {STAR_CTES_SQL} SELECT * FROM dim_artists"
DIM_TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM activity_log
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""
STAGE_ACTIVITY_LOG_SQL = """
SELECT epoch_ms(ts) AS event_time,
       CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS BIGINT) END AS user_id,
       sessionId AS session_id, itemInSession AS item_in_session, page, level, auth, artist, song,
       length, firstName AS first_name, lastName AS last_name, gender, location,
       userAgent AS user_agent,
       CASE WHEN registration IS NOT NULL THEN epoch_ms(CAST(floor(registration) AS BIGINT)) END AS registration_time,
       method, status, log_file
FROM (SELECT * EXCLUDE (log_file), min(log_file) AS log_file FROM activity_log
      GROUP BY ALL) WHERE ts IS NOT NULL
"""
STAGE_SONG_CATALOG_SQL = """
SELECT song_id, title, artist_id, artist_name, artist_location, artist_latitude,
       artist_longitude, duration, year, num_songs, track_file
FROM (SELECT *, row_number() OVER (PARTITION BY track_file ORDER BY song_id) AS rn
      FROM song_catalog) WHERE rn = 1
"""
