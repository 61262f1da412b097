"""Quality reports over the raw inputs and the cleaned tables.

Each report scans every table it inspects once and returns one small row
per check; nothing but that result is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.functions.columns import SAS_MISSING_DATE, file_date_of, number_text
from starling.operators.quality import domain_violations, duplicate_keys, null_counts, row_counts, table_differences
from starling.plans import star, travel
from starling.plans.star import DIM_USERS_SQL
from starling.plans.star_jobs import DELETE_BY_KEYS_SQL, delete_cancelled_users
from starling.schemas import RAW_TABLES
from starling.sources.labels import extract_code_labels
from starling.sources.raw import read_raw

NOT_NULL_COLUMNS = {
    "activity_log": ["ts", "userId", "sessionId", "page"],
    "arrivals": ["i94mode", "i94addr", "depdate", "gender", "biryear"],
    "city_temperatures": ["average_temperature", "average_temperature_uncertainty"],
}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    frames = [null_counts(read_raw(spark, root, t), t, cols) for t, cols in NOT_NULL_COLUMNS.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _log_rules() -> dict:
    c = F.col
    return {
        "activity_log.gender": c("gender").isin("F", "M"),
        "activity_log.level": c("level").isin("free", "paid"),
        "activity_log.method": c("method").isin("GET", "PUT"),
        "activity_log.status": c("status").isin(200, 307, 404),
    }


def _arrival_rules() -> dict:
    c = F.col
    return {
        "arrivals.gender": c("gender").isin("F", "M"),
        "arrivals.i94mon": c("i94mon").between(1, 12),
        "arrivals.i94mode": c("i94mode").isin(1, 2, 3, 9),
        "arrivals.i94visa": c("i94visa").isin(1, 2, 3),
    }


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return domain_violations(read_raw(spark, root, "activity_log"), _log_rules()).unionByName(
        domain_violations(read_raw(spark, root, "arrivals"), _arrival_rules()))


# Tables whose keys are declared unique, with their key columns.
UNIQUE_KEYS = {
    "song_catalog": ["song_id"],
    "arrivals": ["cicid"],
    "airport_codes": ["ident"],
    "city_demographics": ["city", "state_code", "race"],
    "city_temperatures": ["dt", "city", "country"],
}


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    frames = []
    for table, key in UNIQUE_KEYS.items():
        df = read_raw(spark, root, table)
        parts = [number_text(k) if dict(df.dtypes)[k] == "double" else F.col(k) for k in key]
        frames.append(duplicate_keys(df, table, F.concat_ws("|", *parts), key))
    return reduce(lambda a, b: a.unionByName(b), frames)


# Arrivals columns and the code-label section each must be found in.
REFERENCES = [("i94cit", "I94CIT_I94RES", True), ("i94res", "I94CIT_I94RES", True),
              ("i94port", "I94PORT", False), ("i94addr", "I94ADDR", False),
              ("i94mode", "I94MODE", True), ("i94visa", "I94VISA", True)]


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Arrival codes absent from their code list, with the rows holding each.

    The six coded columns are unpivoted in one scan, counted per distinct
    value, and anti-joined with the (small) set of known codes.
    """
    arrivals = read_raw(spark, root, "arrivals")
    refs = F.array(*[F.struct(F.lit(col).alias("reference"),
                              (number_text(col) if numeric else F.col(col)).alias("code"))
                     for col, _, numeric in REFERENCES])
    used = (arrivals.select(F.inline(refs)).filter(F.col("code").isNotNull())
            .groupBy("reference", "code").agg(F.count(F.lit(1)).alias("rows")))
    pairs = extract_code_labels(read_raw(spark, root, "label_lines"))
    known = reduce(lambda a, b: a.unionByName(b), [
        pairs.filter(F.col("section") == section).select(
            F.lit(col).alias("reference"),
            (F.col("code").try_cast("bigint").cast("string") if numeric else F.col("code"))
            .alias("code"))
        for col, section, numeric in REFERENCES]).filter(F.col("code").isNotNull()).distinct()
    return used.join(known, ["reference", "code"], "left_anti").select("reference", "code", "rows")


def check_sentinels(spark: SparkSession, root: str) -> DataFrame:
    fact = travel.fact_arrivals(read_raw(spark, root, "arrivals"))
    dem = travel.dim_demographics(read_raw(spark, root, "city_demographics"))
    missing = F.lit(SAS_MISSING_DATE)
    a = fact.agg(
        F.count_if(F.col("gender") == "NA").alias("gender_na"),
        F.count_if(F.col("i94addr") == "NO ADDR").alias("addr_missing"),
        F.count_if(F.col("biryear") == -999999).alias("biryear_missing"),
        F.count_if(F.col("arrival_date") == missing).alias("arrival_date_missing"),
        F.count_if(F.col("departure_date") == missing).alias("departure_date_missing"))
    d = dem.agg(F.count_if(F.col("veterans_count") == -999).alias("veterans_missing"),
                F.count_if(F.col("foreign_born") == -999).alias("foreign_born_missing"))
    names_a = ["gender_na", "addr_missing", "biryear_missing", "arrival_date_missing",
               "departure_date_missing"]
    names_d = ["veterans_missing", "foreign_born_missing"]

    def long(wide, names):
        return wide.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("sentinel_name"), F.col(n).cast("bigint").alias("rows"))
            for n in names])))
    return long(a, names_a).unionByName(long(d, names_d))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts({name: read_raw(spark, root, name) for name in RAW_TABLES})


def audit_published_table(spark: SparkSession, root: str, published: DataFrame | None = None,
                          source: DataFrame | None = None, key: Sequence[str] = ("user_id",)) -> DataFrame:
    """Name every key whose rows differ between a published table and its source.

    By default the users as of the end of November 2022 are compared with those that
    are left after cancelled users have been removed.
    """
    if published is None:
        log = read_raw(spark, root, "activity_log")
        published = star.dim_users(log.filter(file_date_of("log_file") < F.lit("2022-12-01").cast("date")))
    return table_differences(published, source if source is not None else delete_cancelled_users(spark, root), key)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source and target row counts of the song-play, arrivals and songs loads."""
    log, catalog = read_raw(spark, root, "activity_log"), read_raw(spark, root, "song_catalog")
    arrivals = read_raw(spark, root, "arrivals")
    play_rows = star.shared_plays(log)
    pairs = [
        ("songplays", play_rows, star.fact_from_plays(play_rows, catalog)),
        ("immigrants", travel.air_arrivals(arrivals), travel.fact_arrivals(arrivals)),
        ("songs", catalog.select("song_id").distinct(), star.dim_songs(catalog)),
    ]
    frames = []
    for name, src, tgt in pairs:
        frames.append(src.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("load_name"), F.lit("source").alias("side"), "n"))
        frames.append(tgt.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("load_name"), F.lit("target").alias("side"), "n"))
    counts = reduce(lambda a, b: a.unionByName(b), frames).groupBy("load_name").agg(
        F.max(F.when(F.col("side") == "source", F.col("n"))).alias("source_rows"),
        F.max(F.when(F.col("side") == "target", F.col("n"))).alias("target_rows"))
    return counts.withColumn("equal", F.col("source_rows") == F.col("target_rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

AUDIT_PUBLISHED_TABLE_SQL = f"""
WITH s AS ({DELETE_BY_KEYS_SQL}),
p AS ({DIM_USERS_SQL.replace("FROM activity_log", "FROM (SELECT * FROM activity_log WHERE regexp_extract(log_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') < '2022-12-01')")}),
b AS (SELECT coalesce(p.user_id, s.user_id) AS user_id, p.user_id IS NULL AS missing, s.user_id IS NULL AS extra,
             array_to_string(list_filter([
               CASE WHEN p.first_name IS DISTINCT FROM s.first_name THEN 'first_name' END, CASE WHEN p.gender IS DISTINCT FROM s.gender THEN 'gender' END,
               CASE WHEN p.last_name IS DISTINCT FROM s.last_name THEN 'last_name' END, CASE WHEN p.level IS DISTINCT FROM s.level THEN 'level' END],
               lambda x: x IS NOT NULL), ',') AS changed
      FROM p FULL JOIN s ON p.user_id = s.user_id)
SELECT user_id, CASE WHEN missing THEN 'missing' WHEN extra THEN 'extra' ELSE 'changed' END AS difference,
       CASE WHEN NOT missing AND NOT extra THEN changed END AS changed_columns
FROM b WHERE missing OR extra OR changed <> ''
"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in NOT_NULL_COLUMNS.items() for c in cols)

_DOMAIN = [
    ("activity_log.gender", "activity_log", "gender IN ('F', 'M')"),
    ("activity_log.level", "activity_log", "level IN ('free', 'paid')"),
    ("activity_log.method", "activity_log", "method IN ('GET', 'PUT')"),
    ("activity_log.status", "activity_log", "status IN (200, 307, 404)"),
    ("arrivals.gender", "arrivals", "gender IN ('F', 'M')"),
    ("arrivals.i94mon", "arrivals", "i94mon BETWEEN 1 AND 12"),
    ("arrivals.i94mode", "arrivals", "i94mode IN (1, 2, 3, 9)"),
    ("arrivals.i94visa", "arrivals", "i94visa IN (1, 2, 3)"),
]
CHECK_DOMAIN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*) FILTER (WHERE NOT coalesce({pred}, true)) AS violations FROM {t}"
    for name, t, pred in _DOMAIN)

_NUM_TEXT = ("CASE WHEN {c} = floor({c}) THEN CAST(CAST(floor({c}) AS BIGINT) AS VARCHAR) "
             "ELSE CAST({c} AS VARCHAR) END")
CHECK_UNIQUE_SQL = " UNION ALL ".join([
    "SELECT 'song_catalog' AS table_name, song_id AS key_value, count(*) AS occurrences FROM song_catalog WHERE song_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1",
    f"SELECT 'arrivals', {_NUM_TEXT.format(c='cicid')}, count(*) FROM arrivals WHERE cicid IS NOT NULL GROUP BY 2 HAVING count(*) > 1",
    "SELECT 'airport_codes', ident, count(*) FROM airport_codes WHERE ident IS NOT NULL GROUP BY 2 HAVING count(*) > 1",
    "SELECT 'city_demographics', concat_ws('|', city, state_code, race), count(*) FROM city_demographics WHERE city IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL GROUP BY 2 HAVING count(*) > 1",
    "SELECT 'city_temperatures', concat_ws('|', dt, city, country), count(*) FROM city_temperatures WHERE dt IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL GROUP BY 2 HAVING count(*) > 1",
])

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)


def _check_references_sql() -> str:
    from starling.sources.labels import EXTRACT_CODE_LABELS_SQL
    used = " UNION ALL ".join(
        f"SELECT '{col}' AS reference, {_NUM_TEXT.format(c=col) if numeric else col} AS code FROM arrivals"
        for col, _, numeric in REFERENCES)
    known = " UNION ALL ".join(
        f"SELECT '{col}' AS reference, "
        f"{'CAST(TRY_CAST(code AS BIGINT) AS VARCHAR)' if numeric else 'code'} AS code "
        f"FROM pairs WHERE section = '{section}'"
        for col, section, numeric in REFERENCES)
    return f"""
WITH pairs AS ({EXTRACT_CODE_LABELS_SQL}),
used AS ({used}), known AS ({known})
SELECT reference, code, count(*) AS rows FROM used
WHERE code IS NOT NULL AND (reference, code) NOT IN (SELECT (reference, code) FROM known WHERE code IS NOT NULL)
GROUP BY 1, 2
"""


CHECK_REFERENCES_SQL = _check_references_sql()


def _sentinels_sql() -> str:
    from starling.plans.travel_sql import DIM_DEMOGRAPHICS_SQL, FACT_ARRIVALS_SQL
    a = [("gender_na", "gender = 'NA'"), ("addr_missing", "i94addr = 'NO ADDR'"),
         ("biryear_missing", "biryear = -999999"),
         ("arrival_date_missing", "arrival_date = DATE '9999-09-09'"),
         ("departure_date_missing", "departure_date = DATE '9999-09-09'")]
    d = [("veterans_missing", "veterans_count = -999"), ("foreign_born_missing", "foreign_born = -999")]
    parts = [f"SELECT '{n}' AS sentinel_name, count(*) FILTER (WHERE {p}) AS rows FROM fact" for n, p in a]
    parts += [f"SELECT '{n}', count(*) FILTER (WHERE {p}) FROM dem" for n, p in d]
    return (f"WITH fact AS ({FACT_ARRIVALS_SQL}), dem AS ({DIM_DEMOGRAPHICS_SQL}) "
            + " UNION ALL ".join(parts))


CHECK_SENTINELS_SQL = _sentinels_sql()


def _reconcile_sql() -> str:
    from starling.plans.star import STAR_CTES_SQL
    from starling.plans.travel_sql import FACT_ARRIVALS_SQL
    return f"""
WITH {STAR_CTES_SQL}, fa AS ({FACT_ARRIVALS_SQL}),
r AS (
  SELECT 'songplays' AS load_name, (SELECT count(*) FROM plays) AS source_rows,
         (SELECT count(*) FROM fact) AS target_rows
  UNION ALL SELECT 'immigrants', (SELECT count(*) FROM arrivals WHERE i94mode = 1),
         (SELECT count(*) FROM fa)
  UNION ALL SELECT 'songs', (SELECT count(DISTINCT song_id) FROM song_catalog),
         (SELECT count(*) FROM dim_songs))
SELECT load_name, source_rows, target_rows, source_rows = target_rows AS equal FROM r
"""


RECONCILE_COUNTS_SQL = _reconcile_sql()
