"""Land delivered files as the raw tables that every other job reads.

Deliveries are JSON-lines logs, JSON song files and CSV exports, at any depth under
a folder for each kind. Nothing is inferred: each table has its fixed columns and types.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from starling.schemas import RAW_TABLES
from starling.session import path_join, scratch_path
from starling.sources.files import CORRUPT, path_within, read_lines, read_lines_of_small_files


@dataclass(frozen=True)
class Delivery:
    """Where a table's files lie, and what they are. JSON rows get the path of their file as column ``file``.

    ``small_files`` says that each row has a file of its own.
    """
    folder: str
    file: str | None = None
    small_files: bool = False
    sep: str = ","


DELIVERIES = {
    "activity_log": Delivery("log_data", file="log_file"),
    "song_catalog": Delivery("song_data", file="track_file", small_files=True),
    "city_demographics": Delivery("city_demographics", sep=";"),
    "airport_codes": Delivery("airport_codes"),
    "city_temperatures": Delivery("city_temperatures"),
}


def column_name(heading: str) -> str:
    """A CSV heading as a column name: ``Foreign-born`` and ``ForeignBorn`` become ``foreign_born``."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", heading)
    return re.sub(r"[^a-z0-9]+", "_", words.lower()).strip("_")


def read_json_delivery(spark: SparkSession, folder: str, schema: T.StructType, file: str, small_files: bool = False) -> DataFrame:
    """Rows of JSON-lines files: the fields of ``schema``, ``_corrupt_record`` and ``_unfit``.

    A line that is not a JSON object is kept in ``_corrupt_record``. ``_unfit``
    names the fields whose value does not fit the column's type; such a field is NULL.
    """
    delivered = read_lines_of_small_files(spark, folder, ".json") if small_files else read_lines(spark, folder, "*.json")
    lines = delivered.filter(F.trim("value") != "").select("value", F.col("path").alias(file), F.try_parse_json("value").alias("_json"))
    readable = F.coalesce(F.startswith(F.schema_of_variant("_json"), F.lit("OBJECT")), F.lit(False))
    fields = [f for f in schema.fields if f.name != file]
    typed = lines.select(file, F.when(~readable, F.col("value")).alias(CORRUPT), "_json",
                         *[F.try_variant_get("_json", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in fields])
    unfit = [F.when(F.col(f.name).isNull() & F.try_variant_get("_json", f"$.{f.name}", "string").isNotNull(), f.name) for f in fields]
    return typed.select(*schema.names, CORRUPT, F.array_compact(F.array(*unfit)).alias("_unfit"))


def read_csv_delivery(spark: SparkSession, folder: str, schema: T.StructType, sep: str) -> DataFrame:
    """Rows of CSV files with a heading, as text and matched to ``schema`` by name; empty text is NULL.

    Line breaks, quotes and outer blanks within values are kept. A row with too
    few or too many values is kept in ``_corrupt_record``.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    names = [column_name(c) for c in reader.csv(folder).columns]
    missing = set(schema.names) - set(names)
    if missing:
        raise ValueError(f"{folder} has no column for {sorted(missing)}")
    whole = T.StructType([T.StructField(n, T.StringType()) for n in [*names, CORRUPT]])
    rows = reader.option("columnNameOfCorruptRecord", CORRUPT).schema(whole).csv(folder)
    return rows.select(path_within(folder).alias("_file"), CORRUPT, F.array().cast("array<string>").alias("_unfit"),
                       *[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column: the table's rows, those filled, and the smallest and greatest text. One scan of the table."""
    def extreme(of, field: T.StructField) -> Column:
        return of(field.name) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("string")

    facts = [F.struct(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(f.name).alias("filled"),
                      extreme(F.min, f).alias("smallest"), extreme(F.max, f).alias("greatest")) for f in table.schema.fields]
    return table.agg(F.array(*facts).alias("facts")).select(F.lit(name).alias("table_name"), F.inline("facts"))


def land_table(spark: SparkSession, delivered: str, out: str, name: str) -> dict[str, int]:
    """Write one raw table; return how many rows were unreadable and how many values of each column did not fit.

    Both are counted while the table is written. Only if there are unreadable
    rows are the files read again, to write those to ``unreadable/<table>``.
    """
    kind, schema = DELIVERIES[name], RAW_TABLES[name]
    folder = path_join(delivered, kind.folder)
    rows = read_json_delivery(spark, folder, schema, kind.file, kind.small_files) if kind.file \
        else read_csv_delivery(spark, folder, schema, kind.sep)
    seen = Observation()
    counts = {"": F.count_if(F.col(CORRUPT).isNotNull())} | {c: F.count_if(F.array_contains("_unfit", c)) for c in schema.names}
    (rows.observe(seen, *[n.alias(f"n{k}") for k, n in enumerate(counts.values())])
     .filter(F.col(CORRUPT).isNull()).select(*schema.names).write.parquet(path_join(out, f"{name}.parquet")))
    found = {c: seen.get[f"n{k}"] for k, c in enumerate(counts)}
    if found[""]:
        (rows.filter(F.col(CORRUPT).isNotNull()).select(F.col(kind.file or "_file").alias("file"), F.col(CORRUPT).alias("line"))
         .write.parquet(path_join(out, "unreadable", name)))
    return found


def land_delivered_files(spark: SparkSession, delivered: str, out: str | None = None) -> DataFrame:
    """Land all deliveries under ``delivered`` as raw tables in ``out``, and describe every column.

    Unreadable lines are kept with their file under ``unreadable`` and count
    nowhere. ``faults`` holds a row for each table with unreadable lines, and for
    each column with values that do not fit its type.
    """
    out = out or scratch_path(spark, "landed")
    faults = [(name, column or None, n) for name in DELIVERIES
              for column, n in land_table(spark, delivered, out, name).items() if n]
    spark.createDataFrame(faults, "table_name string, column_name string, faults long").coalesce(1) \
        .write.parquet(path_join(out, "faults"))
    profiles = [column_profile(spark.read.schema(RAW_TABLES[name]).parquet(path_join(out, f"{name}.parquet")), name) for name in DELIVERIES]
    return reduce(DataFrame.unionByName, profiles)
