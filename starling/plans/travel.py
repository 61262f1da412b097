"""Travel-arrivals warehouse: code tables, arrivals fact and reference tables.

Inputs are the arrivals export (numbers as doubles, days since 1960 for
dates), the code-label description file, and three text-only reference
files (city demographics, airport codes, monthly city temperatures).
Every numeric text is converted with ``try_cast`` so one bad value turns
into NULL (or the column's documented default) instead of failing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from starling.functions.columns import number_text, sas_date, whole_number_to_int
from starling.sources.labels import code_table

US_COUNTRY = "United States"
AIR_MODE = 1
# What a missing count of people is stored as, and the code of stays in no known state.
MISSING_COUNT = -999
CATCH_ALL_STATE = "99"


# --------------------------------------------------------------------------
# Code tables
# --------------------------------------------------------------------------

def dim_countries(pairs: DataFrame) -> DataFrame:
    return code_table(pairs, "I94CIT_I94RES", "country_code", "country_name", integer_key=True)


def dim_ports(pairs: DataFrame) -> DataFrame:
    return code_table(pairs, "I94PORT", "port_code", "port_name", integer_key=False)


def dim_states(pairs: DataFrame) -> DataFrame:
    return code_table(pairs, "I94ADDR", "state_code", "state_name", integer_key=False)


def dim_modes(pairs: DataFrame) -> DataFrame:
    return code_table(pairs, "I94MODE", "mode_id", "mode_name", integer_key=True)


def dim_visas(pairs: DataFrame) -> DataFrame:
    return code_table(pairs, "I94VISA", "visa_id", "visa_name", integer_key=True)


# --------------------------------------------------------------------------
# Arrivals
# --------------------------------------------------------------------------

def air_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(F.col("i94mode") == AIR_MODE)


def fact_arrivals(arrivals: DataFrame) -> DataFrame:
    """Air arrivals, typed, with decoded dates and defaults for missing values."""
    a = air_arrivals(arrivals)

    def as_int(c):
        return F.col(c).try_cast("int")
    return a.select(
        F.col("cicid").try_cast("bigint").alias("cicid"),
        as_int("i94yr").alias("i94yr"), as_int("i94mon").alias("i94mon"),
        as_int("i94cit").alias("i94cit"), as_int("i94res").alias("i94res"),
        "i94port",
        sas_date("arrdate").alias("arrival_date"),
        as_int("i94mode").alias("i94mode"),
        F.coalesce("i94addr", F.lit("NO ADDR")).alias("i94addr"),
        sas_date("depdate").alias("departure_date"),
        as_int("i94visa").alias("i94visa"),
        F.coalesce(as_int("biryear"), F.lit(-999999)).alias("biryear"),
        F.coalesce("gender", F.lit("NA")).alias("gender"),
        "visatype",
    )


def landed_air_arrivals(arrivals: DataFrame) -> DataFrame:
    """All 28 raw columns of air arrivals plus integer year and month partitions."""
    return air_arrivals(arrivals).withColumns({
        "year": F.col("i94yr").try_cast("int"), "month": F.col("i94mon").try_cast("int")})


# --------------------------------------------------------------------------
# Reference tables
# --------------------------------------------------------------------------

def dim_demographics(demographics: DataFrame) -> DataFrame:
    """Typed, renamed city demographics; missing veteran and foreign-born counts -> -999."""
    num = whole_number_to_int
    return demographics.select(
        "city", "state",
        F.col("median_age").try_cast("double").alias("median_age"),
        num("male_population").alias("male_population"),
        num("female_population").alias("female_population"),
        num("total_population").alias("total_population"),
        F.coalesce(num("number_of_veterans"), F.lit(-999)).alias("veterans_count"),
        F.coalesce(num("foreign_born"), F.lit(-999)).alias("foreign_born"),
        "race", "state_code",
    )


def dim_airports(airports: DataFrame) -> DataFrame:
    """US airfields, ten columns, integer elevation (NULL unless a whole number)."""
    return airports.filter(F.col("iso_country") == "US").select(
        "ident", "type", "name", whole_number_to_int("elevation_ft").alias("elevation_ft"),
        "iso_country", "iso_region", "municipality", "gps_code", "local_code", "coordinates")


def _iso_date(c: str):
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def dim_temperatures(temperatures: DataFrame, country: str = US_COUNTRY) -> DataFrame:
    """Monthly readings of one country that carry both a value and its uncertainty."""
    t = temperatures.filter((F.col("country") == country)
                            & F.col("average_temperature").isNotNull()
                            & F.col("average_temperature_uncertainty").isNotNull())
    return t.select(
        _iso_date("dt").alias("noted_date"), "city", "country",
        F.col("average_temperature").try_cast("double").alias("average_temperature"),
        F.col("average_temperature_uncertainty").try_cast("double")
        .alias("average_temperature_uncertainty"),
        "latitude", "longitude")


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def arrivals_by_mode(arrivals: DataFrame, modes: DataFrame) -> DataFrame:
    counts = arrivals.groupBy(F.col("i94mode").try_cast("int").alias("i94mode")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.join(modes, counts.i94mode == modes.mode_id, "left") \
        .select("i94mode", "mode_name", "arrivals")


def arrivals_by_port_month(fact: DataFrame, ports: DataFrame) -> DataFrame:
    counts = fact.groupBy("i94port", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.join(ports, counts.i94port == ports.port_code, "left") \
        .select("i94port", "i94yr", "i94mon", "port_name", "arrivals")


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    """Travellers and usable stay lengths (days) of air arrivals per visa type."""
    a = air_arrivals(arrivals)
    usable = (F.col("depdate").isNotNull() & (F.col("depdate") != 0)
              & (F.col("depdate") >= F.col("arrdate")))
    stay = F.when(usable, F.col("depdate") - F.col("arrdate"))
    return a.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.count(stay).alias("usable"),
        F.avg(stay).alias("avg_stay_days"),
        F.max(stay).try_cast("int").alias("max_stay_days"))


def state_arrivals_vs_demographics(arrivals: DataFrame, states: DataFrame,
                                   demographics: DataFrame) -> DataFrame:
    """Air arrivals per state of stay beside the state's foreign-born population."""
    st = states.filter(F.col("state_code") != "99")
    arr = (air_arrivals(arrivals).groupBy(F.col("i94addr").alias("state_code"))
           .agg(F.count(F.lit(1)).alias("arrivals")))
    # City-level figures repeat on every race row: reduce to one per (city, state) first.
    per_city = (demographics.groupBy("state_code", "city")
                .agg(F.max(whole_number_to_int("foreign_born")).alias("fb")))
    dem = per_city.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("fb").alias("foreign_born_total"))
    return (st.join(arr, "state_code", "left").join(dem, "state_code", "left")
            .select("state_code", "state_name",
                    F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
                    F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
                    F.coalesce("foreign_born_total", F.lit(0)).cast("bigint")
                    .alias("foreign_born_total")))


def city_monthly_temperatures(temps: DataFrame) -> DataFrame:
    """Climate normals per city (by coordinates) and calendar month."""
    t = temps.filter(F.col("noted_date").isNotNull())
    return t.groupBy("city", "latitude", "longitude", F.month("noted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("average_temperature").alias("avg_temperature"),
        F.min("average_temperature").alias("min_temperature"),
        F.max("average_temperature").alias("max_temperature"))


def airports_by_region(airports: DataFrame) -> DataFrame:
    return airports.groupBy("iso_region", "type").agg(
        F.count(F.lit(1)).alias("airfields"), F.count("local_code").alias("with_local_code"))


def airports_with_ports(airports: DataFrame, ports: DataFrame) -> DataFrame:
    return airports.join(ports, airports.local_code == ports.port_code).select(
        "ident", "port_name", "name", "iso_country", "iso_region", "municipality", "local_code",
        "coordinates")


def temperature_coverage(temperatures: DataFrame, country: str = US_COUNTRY) -> DataFrame:
    t = temperatures.filter(F.col("country") == country)
    both_missing = F.col("average_temperature").isNull() & \
        F.col("average_temperature_uncertainty").isNull()
    return t.agg(F.count(F.lit(1)).alias("us_readings"),
                 F.count_if(both_missing).alias("missing_both"))


def link_geography(temperatures: DataFrame, demographics: DataFrame,
                   country: str = US_COUNTRY) -> DataFrame:
    """Temperature cities linked to demographic states; names fold case and blanks."""
    def fold(c):
        return F.lower(F.trim(F.col(c)))
    cities = (temperatures.filter(F.col("country") == country)
              .groupBy(fold("city").alias("_k")).agg(F.min("city").alias("city")))
    states = (demographics.groupBy(fold("city").alias("_k"))
              .agg(F.countDistinct("state_code").cast("int").alias("matched_states"),
                   F.min("state_code").alias("_one")))
    linked = cities.join(states, "_k", "left")
    matched = F.coalesce("matched_states", F.lit(0))
    return linked.select(
        "city", matched.alias("matched_states"),
        F.when(matched == 1, F.col("_one")).alias("state_code"),
        (matched > 1).alias("ambiguous"))


def decode_arrivals(arrivals: DataFrame, countries: DataFrame, ports: DataFrame,
                    states: DataFrame, modes: DataFrame, visas: DataFrame) -> DataFrame:
    """Every arrivals row with its coded columns resolved to labels.

    The code tables are small, so Spark broadcasts them and the arrivals are
    decoded in one pass without a shuffle.
    """
    a = arrivals.select(
        F.col("cicid").try_cast("bigint").alias("cicid"),
        F.col("i94cit").try_cast("int").alias("_cit"), F.col("i94res").try_cast("int").alias("_res"),
        F.col("i94port").alias("_port"), F.col("i94addr").alias("_addr"),
        F.col("i94mode").try_cast("int").alias("_mode"),
        F.col("i94visa").try_cast("int").alias("_visa"))
    cit = countries.select(F.col("country_code").alias("_cit"), F.col("country_name").alias("citizenship"))
    res = countries.select(F.col("country_code").alias("_res"), F.col("country_name").alias("residence"))
    out = (a.join(cit, "_cit", "left").join(res, "_res", "left")
           .join(ports.select(F.col("port_code").alias("_port"), "port_name"), "_port", "left")
           .join(states.select(F.col("state_code").alias("_addr"), "state_name"), "_addr", "left")
           .join(modes.select(F.col("mode_id").alias("_mode"), "mode_name"), "_mode", "left")
           .join(visas.select(F.col("visa_id").alias("_visa"), "visa_name"), "_visa", "left"))
    return out.select("cicid", "citizenship", "residence", "port_name", "state_name", "mode_name",
                      "visa_name")


def port_seasonality(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Air arrivals per port and month with the month's share of the port's year.

    Arrivals are counted per (port, year, month) first, so the share is
    computed over a few rows per port however busy the port is.
    """
    monthly = fact.groupBy("i94port", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    yearly = monthly.groupBy("i94port", "i94yr").agg(F.sum("arrivals").alias("_year"))
    return (monthly.join(yearly, ["i94port", "i94yr"])
            .join(ports, monthly.i94port == ports.port_code, "left")
            .select("i94port", "port_name", "i94yr", "i94mon", "arrivals",
                    (F.col("arrivals") / F.col("_year")).alias("share_of_year")))


def visa_overstay_rate(arrivals: DataFrame) -> DataFrame:
    """Per visa type: usable air stays with a real admitted-until date, and how many
    of them end after that date.

    ``dtaddto`` is ``mmddyyyy``; other values (such as ``D/S``, duration of
    status) carry no date and are left out.
    """
    a = air_arrivals(arrivals)
    usable = (F.col("depdate").isNotNull() & (F.col("depdate") != 0)
              & (F.col("depdate") >= F.col("arrdate")))
    limit = F.when(F.col("dtaddto").rlike(r"^\d{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    rows = a.filter(usable).withColumn("_limit", limit).filter(F.col("_limit").isNotNull())
    over = sas_date("depdate") > F.col("_limit")
    return rows.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("stays_with_limit"),
        F.count_if(over).alias("overstays")).withColumn(
        "overstay_rate", F.col("overstays") / F.col("stays_with_limit"))


def placeholder_codes(arrivals: DataFrame, countries: DataFrame, ports: DataFrame) -> DataFrame:
    """Placeholder entries of the country and port lists, with the arrivals of any travel mode that use them.

    A country has a row for citizenship (``i94cit``) and one for residence
    (``i94res``). The arrivals are counted by code in one pass before the join.
    """
    lists = [("i94cit", countries, "country_code", "country_name"), ("i94res", countries, "country_code", "country_name"),
             ("i94port", ports, "port_code", "port_name")]
    entries = reduce(DataFrame.unionByName, [
        table.select(F.lit(column).alias("reference"), F.col(code).cast("string").alias("code"), F.col(name).alias("label"))
        for column, table, code, name in lists])
    placeholders = entries.filter(F.col("label").contains("INVALID") | F.col("label").startswith("No Country Code")
                                  | F.col("label").startswith("No PORT Code"))
    used = arrivals.select(F.inline(F.array(*[
        F.struct(F.lit(column).alias("reference"), (F.col(column) if column == "i94port" else number_text(column)).alias("code"))
        for column, *_ in lists]))).groupBy("reference", "code").agg(F.count(F.lit(1)).alias("arrivals"))
    return (placeholders.join(used, ["reference", "code"], "left")
            .select("reference", "code", "label", F.coalesce("arrivals", F.lit(0)).alias("arrivals")))


def airport_coverage_by_state(fact: DataFrame, airports: DataFrame, states: DataFrame) -> DataFrame:
    """Open airfields and air arrivals of every state of stay, and arrivals per airfield.

    The catch-all state is left out. Both sides are counted by state before they
    meet, so neither multiplies the other.
    """
    fields = (airports.filter((F.col("type") != "closed") & F.col("iso_region").startswith("US-"))
              .groupBy(F.substr("iso_region", F.lit(4)).alias("state_code")).agg(F.count(F.lit(1)).alias("airfields")))
    stays = fact.groupBy(F.col("i94addr").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    return (states.filter(F.col("state_code") != CATCH_ALL_STATE)
            .join(fields, "state_code", "left").join(stays, "state_code", "left")
            .select("state_code", "state_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("airfields", "arrivals")],
                    (F.col("arrivals") / F.col("airfields")).alias("_rate"))
            .select("state_code", "state_name", "airfields", "arrivals",
                    F.when(F.col("airfields") > 0, F.coalesce("_rate", F.lit(0.0))).alias("arrivals_per_airfield")))


def port_city_profile(fact: DataFrame, ports: DataFrame, demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Air arrivals per port and month, with the port city's population and usual temperature that month.

    A port's name ends in its state, as in ``TOWN, ST``. Temperatures name no state, so a city
    has one only if the demographics know its name in the port's state and no other.
    """
    def name(column: str) -> Column:
        return F.lower(F.trim(column)).alias("_name")

    def known(column: str) -> Column:
        return F.max(F.when(F.col(column) != MISSING_COUNT, F.col(column))).alias(column)

    monthly = fact.groupBy("i94port", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    parts = [F.trim(F.regexp_extract("port_name", r"(?s)^(.*),(.*)$", k)) for k in (1, 2)]
    cities = ports.filter(F.col("port_name").contains(",")).select(
        F.col("port_code").alias("i94port"), parts[0].alias("city"), parts[1].alias("state_code"), F.lower(parts[0]).alias("_name"))
    people = demographics.groupBy(name("city"), "state_code").agg(known("total_population"), known("foreign_born"))
    alone = people.groupBy("_name").agg(F.count_distinct("state_code").alias("_states"))
    usual = temperatures.groupBy(name("city"), F.month("noted_date").alias("i94mon")).agg(F.avg("average_temperature").alias("_usual"))
    return (monthly.join(cities, "i94port", "left").join(people, ["_name", "state_code"], "left")
            .join(people.join(alone.filter("_states = 1"), "_name").select("_name", "state_code", F.lit(True).alias("_own")),
                  ["_name", "state_code"], "left")
            .join(usual, ["_name", "i94mon"], "left")
            .select("i94port", "i94yr", "i94mon", "arrivals", "city", "state_code", "total_population", "foreign_born",
                    F.when(F.col("_own"), F.col("_usual")).alias("avg_temperature")))
