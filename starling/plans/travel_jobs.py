"""Travel jobs: each reads the raw landing folder and returns one table or report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starling.plans import travel as T
from starling.plans.published import published
from starling.schemas import ARRIVALS, CITY_TEMPERATURES
from starling.session import scratch_path
from starling.sinks.files import write_partitioned
from starling.sources.labels import extract_code_labels as _extract, labels_as_json_records
from starling.sources.raw import read_raw
from pyspark.sql import types as Tp


def _pairs(spark, root):
    return _extract(read_raw(spark, root, "label_lines"))


def _stored_pairs(spark, root):
    """The parsed labels, written once for jobs that build several code tables from them."""
    pairs, path = _pairs(spark, root), scratch_path(spark, "code_labels")
    pairs.write.parquet(path)
    return spark.read.schema(pairs.schema).parquet(path)


def extract_code_labels(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root)


def code_labels_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON object per section with its ordered pairs, and read it back."""
    out = out or scratch_path(spark, "code_labels_json")
    labels_as_json_records(_pairs(spark, root)).write.mode("overwrite").json(out)
    schema = Tp.StructType([
        Tp.StructField("section", Tp.StringType()),
        Tp.StructField("pairs", Tp.ArrayType(Tp.StructType([
            Tp.StructField("key", Tp.StringType()), Tp.StructField("val", Tp.StringType())])))])
    return spark.read.schema(schema).json(out)


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    return T.dim_countries(_pairs(spark, root))


def dim_ports(spark: SparkSession, root: str) -> DataFrame:
    return T.dim_ports(_pairs(spark, root))


def dim_states(spark: SparkSession, root: str) -> DataFrame:
    return T.dim_states(_pairs(spark, root))


def dim_modes(spark: SparkSession, root: str) -> DataFrame:
    return T.dim_modes(_pairs(spark, root))


def dim_visas(spark: SparkSession, root: str) -> DataFrame:
    return T.dim_visas(_pairs(spark, root))


def fact_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(T.fact_arrivals(read_raw(spark, root, "arrivals")), "immigrants", out)


def dim_demographics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(T.dim_demographics(read_raw(spark, root, "city_demographics")),
                     "us_city_demographics", out)


def dim_airports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(T.dim_airports(read_raw(spark, root, "airport_codes")), "airports", out)


def dim_temperatures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return published(T.dim_temperatures(read_raw(spark, root, "city_temperatures")),
                     "temperatures", out)


def land_air_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land air arrivals as Parquet partitioned by integer year and month."""
    out = out or scratch_path(spark, "arrivals_landed")
    rows = T.landed_air_arrivals(read_raw(spark, root, "arrivals"))
    write_partitioned(rows, out, ["year", "month"])
    schema = Tp.StructType(ARRIVALS.fields + [Tp.StructField("year", Tp.IntegerType()),
                                              Tp.StructField("month", Tp.IntegerType())])
    return spark.read.schema(schema).parquet(out)


def land_country_temperatures(spark: SparkSession, root: str, country: str = T.US_COUNTRY,
                              out: str | None = None) -> DataFrame:
    """Land one country's readings as Parquet partitioned by country and city."""
    out = out or scratch_path(spark, "temperatures_landed")
    temps = read_raw(spark, root, "city_temperatures")
    rows = temps.filter(temps.country == country)
    write_partitioned(rows, out, ["country", "city"])
    # Text partition values must stay text: read with the all-string schema.
    return spark.read.schema(CITY_TEMPERATURES).parquet(out).select(*CITY_TEMPERATURES.names)


def arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return T.arrivals_by_mode(read_raw(spark, root, "arrivals"), T.dim_modes(_pairs(spark, root)))


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    return T.arrivals_by_port_month(T.fact_arrivals(read_raw(spark, root, "arrivals")),
                                    T.dim_ports(_pairs(spark, root)))


def stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return T.stay_length_by_visa(read_raw(spark, root, "arrivals"))


def state_arrivals_vs_demographics(spark: SparkSession, root: str) -> DataFrame:
    return T.state_arrivals_vs_demographics(read_raw(spark, root, "arrivals"),
                                            T.dim_states(_pairs(spark, root)),
                                            read_raw(spark, root, "city_demographics"))


def city_monthly_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return T.city_monthly_temperatures(T.dim_temperatures(read_raw(spark, root, "city_temperatures")))


def airports_by_region(spark: SparkSession, root: str) -> DataFrame:
    return T.airports_by_region(T.dim_airports(read_raw(spark, root, "airport_codes")))


def airports_with_ports(spark: SparkSession, root: str) -> DataFrame:
    return T.airports_with_ports(T.dim_airports(read_raw(spark, root, "airport_codes")),
                                 T.dim_ports(_pairs(spark, root)))


def temperature_coverage(spark: SparkSession, root: str) -> DataFrame:
    return T.temperature_coverage(read_raw(spark, root, "city_temperatures"))


def link_geography(spark: SparkSession, root: str) -> DataFrame:
    return T.link_geography(read_raw(spark, root, "city_temperatures"),
                            read_raw(spark, root, "city_demographics"))


def placeholder_codes(spark: SparkSession, root: str) -> DataFrame:
    pairs = _pairs(spark, root)
    return T.placeholder_codes(read_raw(spark, root, "arrivals"), T.dim_countries(pairs), T.dim_ports(pairs))


def airport_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    return T.airport_coverage_by_state(T.fact_arrivals(read_raw(spark, root, "arrivals")),
                                       T.dim_airports(read_raw(spark, root, "airport_codes")), T.dim_states(_pairs(spark, root)))


def port_city_profile(spark: SparkSession, root: str) -> DataFrame:
    return T.port_city_profile(T.fact_arrivals(read_raw(spark, root, "arrivals")), T.dim_ports(_pairs(spark, root)),
                               T.dim_demographics(read_raw(spark, root, "city_demographics")),
                               T.dim_temperatures(read_raw(spark, root, "city_temperatures")))


def decode_arrivals(spark: SparkSession, root: str) -> DataFrame:
    pairs = _stored_pairs(spark, root)
    return T.decode_arrivals(read_raw(spark, root, "arrivals"), T.dim_countries(pairs),
                             T.dim_ports(pairs), T.dim_states(pairs), T.dim_modes(pairs),
                             T.dim_visas(pairs))


# Published travel tables: name -> key columns.
TRAVEL_KEYS = {
    "countries": ["country_code"], "ports": ["port_code"], "states": ["state_code"],
    "modes": ["mode_id"], "visas": ["visa_id"], "immigrants": ["cicid"],
    "us_city_demographics": ["city", "state_code", "race"], "airports": ["ident"],
    "temperatures": ["noted_date", "city", "country", "latitude", "longitude"],
}


def build_travel_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the code labels, clean every input, publish nine tables, report counts.

    Every table becomes visible only after its key is proven unique and its rows
    are as many as the source rows, or codes, that belong in it.
    """
    from starling.operators import quality as Q
    from starling.session import path_join
    from starling.sinks import tables as tbl

    out = out or scratch_path(spark, "travel")
    pairs = _stored_pairs(spark, root)
    arrivals = read_raw(spark, root, "arrivals")
    built = {
        "countries": T.dim_countries(pairs), "ports": T.dim_ports(pairs),
        "states": T.dim_states(pairs), "modes": T.dim_modes(pairs), "visas": T.dim_visas(pairs),
        "immigrants": T.fact_arrivals(arrivals),
        "us_city_demographics": T.dim_demographics(read_raw(spark, root, "city_demographics")),
        "airports": T.dim_airports(read_raw(spark, root, "airport_codes")),
        "temperatures": T.dim_temperatures(read_raw(spark, root, "city_temperatures")),
    }
    codes = {r["section"]: (r["texts"], r["numbers"]) for r in pairs.groupBy("section").agg(
        F.countDistinct("code").alias("texts"), F.countDistinct(F.col("code").try_cast("int")).alias("numbers")).collect()}
    sections = {"countries": ("I94CIT_I94RES", 1), "ports": ("I94PORT", 0), "states": ("I94ADDR", 0),
                "modes": ("I94MODE", 1), "visas": ("I94VISA", 1)}
    sources = {
        "immigrants": ("arrivals", f"i94mode = {T.AIR_MODE}"),
        "us_city_demographics": ("city_demographics", "true"), "airports": ("airport_codes", "iso_country = 'US'"),
        "temperatures": ("city_temperatures", f"country = '{T.US_COUNTRY}' and average_temperature is not null "
                                              "and average_temperature_uncertainty is not null"),
    }
    expected = {name: codes.get(section, (0, 0))[kind] for name, (section, kind) in sections.items()}
    expected |= {name: read_raw(spark, root, table).filter(rule).count() for name, (table, rule) in sources.items()}
    for name, df in built.items():
        tbl.publish(df, path_join(out, name), checks=[Q.require_unique(TRAVEL_KEYS[name])],
                    expected_rows=expected[name])
    return Q.row_counts({name: tbl.read_current(spark, path_join(out, name)) for name in built})


def port_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return T.port_seasonality(T.fact_arrivals(read_raw(spark, root, "arrivals")),
                              T.dim_ports(_pairs(spark, root)))


def visa_overstay_rate(spark: SparkSession, root: str) -> DataFrame:
    return T.visa_overstay_rate(read_raw(spark, root, "arrivals"))
