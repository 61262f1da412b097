"""User and session activity reports over the raw log.

These reports work on distinct events (a file delivered twice adds
nothing) of identified users (``userId`` all digits) with a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starling.functions.columns import digits_to_long, epoch_millis_ntz, file_date_of, is_digits, row_key
from starling.operators.ordered import with_previous
from starling.plans.star import EVENT_KEY_FIELDS, PLAY_PAGE, STAR_CTES_SQL, dim_users, user_plays
from starling.schemas import EVENT_FIELDS


def identified_events(log: DataFrame) -> DataFrame:
    """Distinct events with a timestamp and an all-digit ``userId``."""
    return (log.filter(F.col("ts").isNotNull() & is_digits("userId"))
            .select(*EVENT_FIELDS).distinct()
            .withColumn("user_id", digits_to_long("userId")))


def _event_key() -> F.Column:
    """16 bytes that stand for all fields of an event, so that finding repeats does not hold the fields in memory."""
    return F.unhex(row_key(EVENT_KEY_FIELDS)).alias("_event")


def _is_play() -> F.Column:
    return (F.col("page") == PLAY_PAGE).cast("int")


def session_stats(log: DataFrame) -> DataFrame:
    """Per (user, session): first and last event, events, plays and duration."""
    ev = identified_events(log)
    agg = ev.groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("events"), F.sum(_is_play()).cast("bigint").alias("plays"))
    return agg.select(
        "user_id", "session_id",
        epoch_millis_ntz("_first").alias("first_event"),
        epoch_millis_ntz("_last").alias("last_event"),
        "events", "plays",
        F.floor((F.col("_last") - F.col("_first")) / 1000).cast("bigint").alias("duration_seconds"))


def user_activity_summary(log: DataFrame) -> DataFrame:
    """Per user: plays, sessions, distinct songs, first and last play, current level."""
    up = user_plays(log)
    agg = up.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct("song", "artist").alias("distinct_songs"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    current = dim_users(log).select("user_id", F.col("level").alias("current_level"))
    return agg.join(current, "user_id", "left").select(
        "user_id", "plays", "sessions", "distinct_songs",
        epoch_millis_ntz("_first").alias("first_play"),
        epoch_millis_ntz("_last").alias("last_play"), "current_level")


def level_change_events(log: DataFrame) -> DataFrame:
    """Every play whose level differs from the same user's previous play.

    Plays are ordered per user by (ts, sessionId, itemInSession).  The
    previous play is found over range partitions of (user, time), so a user
    holding a large share of all plays is spread over many tasks.
    """
    up = user_plays(log).select("user_id", "ts", "sessionId", "itemInSession", "level")
    order = ["ts", "sessionId", "itemInSession", "level"]
    prev = with_previous(up, "user_id", order, "level", out="from_level")
    changes = prev.filter(F.col("from_level").isNotNull() & F.col("level").isNotNull()
                          & (F.col("from_level") != F.col("level")))
    return changes.select("user_id", epoch_millis_ntz("ts").alias("change_time"),
                          "from_level", F.col("level").alias("to_level"))


def approx_session_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sessions and approximate p50/p90/p99 of plays per session, per level.

    A session's level is that of its first event; its length counts its
    plays (0 included).  ``percentile_approx`` with ``accuracy`` = 10,000
    keeps the rank error under 0.01% of the session count, far inside 1%.
    """
    ev = (log.filter(F.col("ts").isNotNull() & is_digits("userId"))
          .select(*EVENT_FIELDS).distinct())
    per_session = ev.groupBy("userId", "sessionId").agg(
        F.min(F.struct("ts", "itemInSession", "level")).alias("_first"),
        F.sum(_is_play()).alias("length"))
    sessions = per_session.select(F.col("_first.level").alias("level"),
                                  F.col("length").cast("double").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "level", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_daily_active_users(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users and exact events per UTC day.

    Users are counted with mergeable HLL sketches: per-day sketches can be
    stored and unioned into weeks or months without rescanning the log.
    """
    rows = log.filter(F.col("ts").isNotNull() & is_digits("userId"))
    day = F.to_date(epoch_millis_ntz("ts"))
    return rows.groupBy(day.alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_config_k)).alias("users"),
        F.count(F.lit(1)).alias("events"))


def source_manifest(log: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows repeated within it, and late rows.

    Exact repeats are counted by grouping on a key of every column first (partial
    aggregation keeps this cheap), then rolled up per file.
    """
    groups = log.select("log_file", "ts", _event_key()).groupBy("log_file", "ts", "_event").agg(F.count(F.lit(1)).alias("_n"))
    file_date = file_date_of("log_file")
    late = F.when(F.col("ts").isNotNull() & (F.to_date(epoch_millis_ntz("ts")) < file_date), 1) \
        .otherwise(0)
    return groups.groupBy("log_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum(F.col("_n") * late).alias("late_rows"),
    ).select("log_file", file_date.alias("file_date"), "rows", "repeated_rows", "late_rows")


def song_approval(log: DataFrame) -> DataFrame:
    """Plays, thumbs up and thumbs down of each (song, artist).

    A thumb belongs to the latest earlier play of the same user and session; one
    without such a play counts nowhere. Of plays at the same time, the one with
    the greatest position, then song, then artist takes it. Rows meet only within
    one session, so a busy user is spread over many tasks.
    """
    thumbs = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down"}
    events = (log.filter(F.col("page").isin(PLAY_PAGE, *thumbs) & F.col("ts").isNotNull() & F.col("userId").rlike(r"\A[0-9]+\z"))
              .select("userId", "sessionId", "ts", "itemInSession", "page", "song", "artist", _event_key()).distinct())
    play = F.col("page") == PLAY_PAGE
    earlier = Window.partitionBy("userId", "sessionId").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(play, F.struct("ts", "itemInSession", "song", "artist"))).over(earlier)
    rated = events.select("page", "song", "artist", last.alias("last")).filter(play | F.col("last").isNotNull())
    return (rated.groupBy(*[F.when(play, F.col(c)).otherwise(F.col(f"last.{c}")).alias(c) for c in ("song", "artist")])
            .agg(F.count_if(play).alias("plays"), *[F.count_if(F.col("page") == page).alias(name) for page, name in thumbs.items()]))


CHURN_PAGE = "Cancellation Confirmation"


def listener_churn_drivers(log: DataFrame) -> DataFrame:
    """The mean of each behaviour feature among churned and among retained users.

    Features are shares and rates, which don't depend on how long a user was
    seen: the share of each page, of paid events, and the events per session. A
    churned user counts up to the first confirmation of the cancellation.
    """
    events = log.filter(is_digits("userId")).withColumn("user_id", digits_to_long("userId"))
    left = events.filter(F.col("page") == CHURN_PAGE).groupBy("user_id").agg(F.min("ts").alias("until"), F.lit(True).alias("churned"))
    seen = (events.filter(F.col("ts").isNotNull() & ~F.col("page").isin("Cancel", CHURN_PAGE)).select("user_id", *EVENT_FIELDS).distinct()
            .join(left, "user_id", "left").filter(F.col("until").isNull() | (F.col("ts") <= F.col("until"))))
    # A row for each user, session and page. Written once: users, pages and features read it.
    visits = seen.groupBy("user_id", F.coalesce("churned", F.lit(False)).alias("churned"), "sessionId", "page").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "paid").alias("paid")).checkpoint()
    users = visits.groupBy("user_id", "churned").agg(
        F.sum("n").alias("events"), F.sum("paid").alias("paid"), F.count_distinct("sessionId").alias("sessions"))
    rates = users.select("churned", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), value.alias("value"))
        for name, value in (("paid_share", F.col("paid") / F.col("events")), ("events_per_session", F.col("events") / F.col("sessions")))])))
    shares = (visits.groupBy("user_id", "page").agg(F.sum("n").alias("n")).join(users, "user_id")
              .select("churned", F.concat(F.lit("page:"), "page").alias("feature"), (F.col("n") / F.col("events")).alias("value")))
    # Users who never visited a page have no row for it, so sums are divided by the number of all users.
    counts = dict(users.groupBy("churned").count().collect())

    def mean(churned: bool) -> F.Column:
        total = F.coalesce(F.sum(F.when(F.col("churned") == churned, F.col("value"))), F.lit(0.0))
        return total / F.lit(counts[churned]) if churned in counts else F.lit(None).cast("double")

    return rates.unionByName(shares).groupBy("feature").agg(mean(True).alias("churned_mean"), mean(False).alias("retained_mean"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_IDENTIFIED = """
ev AS (SELECT DISTINCT * EXCLUDE (log_file), TRY_CAST(userId AS BIGINT) AS user_id
       FROM activity_log WHERE ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+'))
"""

SESSION_STATS_SQL = f"""
WITH {_IDENTIFIED}
SELECT user_id, sessionId AS session_id, epoch_ms(min(ts)) AS first_event,
       epoch_ms(max(ts)) AS last_event, count(*) AS events,
       CAST(sum(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END) AS BIGINT) AS plays,
       CAST(floor((max(ts) - min(ts)) / 1000) AS BIGINT) AS duration_seconds
FROM ev GROUP BY user_id, sessionId
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {STAR_CTES_SQL}
SELECT p.user_id, count(*) AS plays, count(DISTINCT p.sessionId) AS sessions,
       count(DISTINCT struct_pack(s := p.song, a := p.artist))
         FILTER (WHERE p.song IS NOT NULL AND p.artist IS NOT NULL) AS distinct_songs,
       epoch_ms(min(p.ts)) AS first_play, epoch_ms(max(p.ts)) AS last_play,
       any_value(u.level) AS current_level
FROM user_plays p LEFT JOIN dim_users u USING (user_id) GROUP BY p.user_id
"""

LEVEL_CHANGE_EVENTS_SQL = f"""
WITH {STAR_CTES_SQL},
ordered AS (
  SELECT user_id, ts, level,
         lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession,
                          level NULLS FIRST) AS from_level
  FROM user_plays)
SELECT user_id, epoch_ms(ts) AS change_time, from_level, level AS to_level
FROM ordered WHERE from_level <> level
"""

SOURCE_MANIFEST_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM activity_log GROUP BY ALL),
d AS (SELECT *, CAST(strptime(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d')
                     AS DATE) AS file_date FROM g)
SELECT log_file, any_value(file_date) AS file_date, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN ts IS NOT NULL AND CAST(epoch_ms(ts) AS DATE) < file_date
                THEN n ELSE 0 END) AS BIGINT) AS late_rows
FROM d GROUP BY log_file
"""


def weekly_retention(log: DataFrame) -> DataFrame:
    """Share of each first-play week's listeners who play again N weeks later.

    Weeks start on Monday (UTC).  A user's cohort is the week of their first
    play; ``weeks_since`` 0 is that week itself (retention 1.0).  The work is
    on one row per (user, week) with a play, so it stays small per user.
    """
    week = F.to_date(F.date_trunc("week", epoch_millis_ntz("ts")))
    user_weeks = user_plays(log).select("user_id", week.alias("week")).distinct()
    first = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (user_weeks.join(first, "user_id")
              .withColumn("weeks_since",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "weeks_since")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "weeks_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


WEEKLY_RETENTION_SQL = f"""
WITH {STAR_CTES_SQL},
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week FROM user_plays),
f AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1),
a AS (SELECT f.cohort_week, CAST((uw.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since,
             count(*) AS active_users
      FROM uw JOIN f USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.weeks_since, s.cohort_users, a.active_users,
       a.active_users / s.cohort_users AS retention
FROM a JOIN s USING (cohort_week)
"""


UPGRADE_PAGE = "Submit Upgrade"
ADVERT_PAGE = "Roll Advert"


def ad_exposure_before_upgrade(log: DataFrame) -> DataFrame:
    """Adverts per session before a user's first upgrade, against users who never upgrade.

    For users who upgrade, only events before their first upgrade count; for
    the others, all of their events do.
    """
    ev = identified_events(log)
    first_up = (ev.filter(F.col("page") == UPGRADE_PAGE).groupBy("user_id")
                .agg(F.min("ts").alias("_up")))
    span = (ev.join(first_up, "user_id", "left")
            .filter(F.col("_up").isNull() | (F.col("ts") < F.col("_up"))))
    per_user = span.groupBy("user_id").agg(
        F.max(F.col("_up").isNotNull()).alias("upgraded"),
        F.countDistinct("sessionId").alias("sessions"),
        F.sum((F.col("page") == ADVERT_PAGE).cast("long")).alias("adverts"))
    return per_user.groupBy("upgraded").agg(
        F.count(F.lit(1)).alias("users"), F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("adverts").cast("bigint").alias("adverts")).withColumn(
        "adverts_per_session", F.col("adverts") / F.col("sessions"))


AD_EXPOSURE_BEFORE_UPGRADE_SQL = """
WITH ev AS (SELECT DISTINCT * EXCLUDE (log_file), TRY_CAST(userId AS BIGINT) AS user_id
            FROM activity_log WHERE ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')),
up AS (SELECT user_id, min(ts) AS up FROM ev WHERE page = 'Submit Upgrade' GROUP BY 1),
span AS (SELECT ev.*, up.up FROM ev LEFT JOIN up USING (user_id) WHERE up.up IS NULL OR ev.ts < up.up),
per_user AS (SELECT user_id, bool_or(up IS NOT NULL) AS upgraded, count(DISTINCT sessionId) AS sessions,
                    count(*) FILTER (WHERE page = 'Roll Advert') AS adverts FROM span GROUP BY 1)
SELECT upgraded, count(*) AS users, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(adverts) AS BIGINT) AS adverts, sum(adverts) / sum(sessions) AS adverts_per_session
FROM per_user GROUP BY 1
"""

SONG_APPROVAL_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (log_file) FROM activity_log
           WHERE ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
t AS (SELECT *, row_number() OVER () AS thumb FROM e WHERE page IN ('Thumbs Up', 'Thumbs Down')),
credited AS (
  SELECT t.page, p.song, p.artist, row_number() OVER (PARTITION BY thumb ORDER BY p.ts DESC, p.itemInSession DESC NULLS LAST,
         p.song DESC NULLS LAST, p.artist DESC NULLS LAST) AS place
  FROM t JOIN p ON p.userId = t.userId AND p.sessionId = t.sessionId AND p.ts < t.ts)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down
FROM (SELECT page, song, artist FROM p UNION ALL SELECT page, song, artist FROM credited WHERE place = 1) GROUP BY 1, 2
"""

LISTENER_CHURN_DRIVERS_SQL = """
WITH l AS (SELECT *, TRY_CAST(userId AS BIGINT) AS user_id FROM activity_log WHERE regexp_full_match(userId, '[0-9]+')),
c AS (SELECT user_id, min(ts) AS until FROM l WHERE page = 'Cancellation Confirmation' GROUP BY 1),
e AS (SELECT DISTINCT * EXCLUDE (log_file) FROM l WHERE ts IS NOT NULL AND page NOT IN ('Cancel', 'Cancellation Confirmation')),
k AS (SELECT e.*, c.user_id IS NOT NULL AS churned FROM e LEFT JOIN c USING (user_id) WHERE until IS NULL OR ts <= until),
u AS (SELECT user_id, churned, count(*) AS n, count(*) FILTER (WHERE level = 'paid') AS paid, count(DISTINCT sessionId) AS sessions
      FROM k GROUP BY 1, 2),
f AS (
  SELECT user_id, churned, 'page:' || page AS feature, coalesce(visits, 0) / n AS value
  FROM u CROSS JOIN (SELECT DISTINCT page FROM k) LEFT JOIN (SELECT user_id, page, count(*) AS visits FROM k GROUP BY 1, 2) USING (user_id, page)
  UNION ALL SELECT user_id, churned, 'paid_share', paid / n FROM u
  UNION ALL SELECT user_id, churned, 'events_per_session', n / sessions FROM u)
SELECT feature, avg(value) FILTER (WHERE churned) AS churned_mean, avg(value) FILTER (WHERE NOT churned) AS retained_mean
FROM f GROUP BY 1
"""
