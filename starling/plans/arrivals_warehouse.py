"""The arrivals fact by month, loaded one export at a time, with a report of every country's inflow.

An export holds all arrivals of one month. Loading it replaces that month and the
report together, in one switch, so readers never meet a missing or half-written
month, and loading an export twice, or months in any order, gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from starling.plans import travel
from starling.schemas import ARRIVALS
from starling.session import scratch_path
from starling.sinks.commits import CommittedTables
from starling.sources.labels import extract_code_labels
from starling.sources.raw import read_raw


def country_inflow(fact: DataFrame, countries: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Arrivals of every country of residence in each of ``months``, and the change from the month before.

    A country has a row for every month, with 0 if none arrived. The month before
    counts only if it is among ``months``. One list of months per country is all
    that is put together, so no country's arrivals meet in one task.
    """
    number = F.col("i94yr") * 12 + F.col("i94mon") - 1
    counted = fact.groupBy("i94res", number.alias("number")).agg(F.count(F.lit(1)).alias("n"))
    known = sorted(year * 12 + month - 1 for year, month in months)
    every = F.array(*[F.struct(F.lit(k).alias("number"), F.lit(k - 1 in known).alias("follows")) for k in known])

    def arrived(month: F.Column) -> F.Column:
        return F.coalesce(F.try_element_at("by_month", month), F.lit(0))

    rows = (counted.groupBy("i94res").agg(F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("by_month"))
            .select("i94res", "by_month", F.inline(every))
            .select("i94res", "number", arrived(F.col("number")).alias("arrivals"),
                    F.when(F.col("follows"), arrived(F.col("number") - 1)).alias("previous_arrivals")))
    return (rows.join(countries.withColumnRenamed("country_code", "i94res"), "i94res", "left")
            .select("i94res", F.floor(F.col("number") / 12).cast("int").alias("i94yr"), (F.col("number") % 12 + 1).alias("i94mon"),
                    "country_name", "arrivals", "previous_arrivals", (F.col("arrivals") - F.col("previous_arrivals")).alias("change")))


class ArrivalsWarehouse:
    """Tables ``immigrants``, by month, and ``inflow`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = CommittedTables(spark, root)
        nothing = spark.createDataFrame([], ARRIVALS)
        self._immigrants = travel.fact_arrivals(nothing).schema
        self._inflow = country_inflow(travel.fact_arrivals(nothing), spark.createDataFrame(
            [], "country_code int, country_name string"), [(1, 1)]).schema

    def load(self, export: DataFrame, countries: DataFrame) -> None:
        """Replace the months of ``export``, also those left without air arrivals, and renew the report."""
        state = self.store.state()
        delivered = export.select(*[F.col(c).try_cast("int").alias(c) for c in ("i94yr", "i94mon")]).distinct().collect()
        part = F.format_string("%04d-%02d", "i94yr", "i94mon")
        written = self.store.write(travel.fact_arrivals(export), "immigrants", part, ["i94port", "arrival_date"])
        emptied = {f"{r.i94yr:04d}-{r.i94mon:02d}" for r in delivered}
        months = {k: v for k, v in state.get("immigrants", {}).items() if k not in emptied} | written
        state = state | {"immigrants": months}
        report = country_inflow(self.store.read("immigrants", self._immigrants, state), countries,
                                [tuple(map(int, k.split("-"))) for k in months]) if months else None
        self.store.commit(state | {"inflow": self.store.write(report, "inflow", sort=["i94res", "i94yr", "i94mon"]) if months else {}})

    def immigrants(self) -> DataFrame:
        return self.store.read("immigrants", self._immigrants)

    def inflow(self) -> DataFrame:
        return self.store.read("inflow", self._inflow)


def monthly_arrivals_update(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Load the export of one month, or without one those of all months, and return the inflow report."""
    tables = ArrivalsWarehouse(spark, warehouse or scratch_path(spark, "arrivals"))
    export = read_raw(spark, root, "arrivals")
    if year is not None:
        export = export.filter((F.col("i94yr") == year) & (F.col("i94mon") == month))
    tables.load(export, travel.dim_countries(extract_code_labels(read_raw(spark, root, "label_lines"))))
    return tables.inflow()
