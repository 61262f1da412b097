"""Explicit schemas of the raw inputs and of the published tables.

Raw inputs are read with these schemas rather than inferred ones, so a
file with a missing or re-typed column fails loudly (or reads as NULL)
instead of silently changing the plan.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One row per logged app event, with the log's own field names.
ACTIVITY_LOG = _struct(
    ("log_file", S), ("artist", S), ("auth", S), ("firstName", S), ("gender", S),
    ("itemInSession", I), ("lastName", S), ("length", D), ("level", S), ("location", S),
    ("method", S), ("page", S), ("registration", D), ("sessionId", L), ("song", S),
    ("status", I), ("ts", L), ("userAgent", S), ("userId", S),
)

# The event fields without the delivery file; two rows equal in these are one event.
EVENT_FIELDS = [f.name for f in ACTIVITY_LOG.fields if f.name != "log_file"]

# One row per song file of the catalog.
SONG_CATALOG = _struct(
    ("song_id", S), ("num_songs", I), ("artist_id", S), ("artist_latitude", D),
    ("artist_longitude", D), ("artist_location", S), ("artist_name", S), ("title", S),
    ("duration", D), ("year", I), ("track_file", S),
)

# Travel arrivals as exported from SAS: numbers are doubles.
ARRIVALS = _struct(
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D),
    ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S), ("occup", S),
    ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S), ("biryear", D),
    ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S), ("admnum", D),
    ("fltno", S), ("visatype", S),
)

LABEL_LINES = _struct(("file_name", S), ("line_no", I), ("text", S))

CITY_DEMOGRAPHICS = _struct(
    ("city", S), ("state", S), ("median_age", S), ("male_population", S),
    ("female_population", S), ("total_population", S), ("number_of_veterans", S),
    ("foreign_born", S), ("average_household_size", S), ("state_code", S), ("race", S),
    ("count", S),
)

AIRPORT_CODES = _struct(
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", S), ("continent", S),
    ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
    ("iata_code", S), ("local_code", S), ("coordinates", S),
)

CITY_TEMPERATURES = _struct(
    ("dt", S), ("average_temperature", S), ("average_temperature_uncertainty", S),
    ("city", S), ("country", S), ("latitude", S), ("longitude", S),
)

RAW_TABLES = {
    "activity_log": ACTIVITY_LOG,
    "song_catalog": SONG_CATALOG,
    "arrivals": ARRIVALS,
    "label_lines": LABEL_LINES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
    "city_temperatures": CITY_TEMPERATURES,
}

# Published star tables.
SONGPLAYS = T.StructType([
    T.StructField("songplay_id", S), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("user_id", L), T.StructField("level", S), T.StructField("song_id", S),
    T.StructField("artist_id", S), T.StructField("session_id", L),
    T.StructField("location", S), T.StructField("user_agent", S),
    T.StructField("year", I), T.StructField("month", I),
])
SONGPLAY_COLUMNS = [f.name for f in SONGPLAYS.fields]

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]

TIME = T.StructType([T.StructField("start_time", T.TimestampNTZType())] + [
    T.StructField(name, I) for name in ("hour", "day", "week", "month", "year", "weekday")])
