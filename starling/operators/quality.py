"""Data-quality checks as ordinary aggregations.

Each check is one aggregate over the table it inspects, so a suite of
checks scans each table once and returns a small result; only that result
(one row per check) ever reaches the driver.  NULL passes a domain rule,
as in SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long_rows(wide: DataFrame, names: Sequence[str], label: str, value: str,
               extra: dict[str, str] | None = None) -> DataFrame:
    """Turn a one-row aggregate with one column per name into (label, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"`{n}`").cast("bigint").alias(value))
                      for n in names])
    out = wide.select(F.inline(pairs))
    for k, v in (extra or {}).items():
        out = out.withColumn(k, F.lit(v))
    return out


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count) for each listed column; one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _long_rows(wide, columns, "column_name", "null_count", {"table_name": table}) \
        .select("table_name", "column_name", "null_count")


def domain_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule_name, violations): rows where a rule's predicate is false (NULL passes)."""
    wide = df.agg(*[F.count_if(~F.coalesce(pred, F.lit(True))).alias(name)
                    for name, pred in rules.items()])
    return _long_rows(wide, list(rules), "rule_name", "violations")


def duplicate_keys(df: DataFrame, table: str, key_text: Column, key_cols: Sequence[str]) -> DataFrame:
    """(table_name, key_value, occurrences) for keys held by more than one row.

    Keys are compared column by column; ``key_text`` only writes the repeated ones.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    return (df.filter(present).groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), key_text.alias("key_value"), "occurrences"))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One labelled row count per table, as one union of one-row aggregates."""
    return _union([df.agg(F.count(F.lit(1)).alias(count_col))
                   .select(F.lit(name).alias(name_col), count_col) for name, df in tables.items()])


def orphans(child: DataFrame, parent: DataFrame, on: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    return child.filter(present).join(parent.select(*on).distinct(), list(on), "left_anti")


def table_differences(published: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every key whose rows differ between two tables: ``key``, ``difference`` and ``changed_columns``.

    A key is ``missing`` in the published table, ``extra`` in it, or ``changed``,
    with the names of the columns that differ. Both tables are cut down to the key
    and a 64-bit digest of each other value, so long texts are never shuffled
    and a single grouping by key compares them. The order of rows and columns does
    not matter. A key that a table holds twice fails the query.
    """
    if set(published.columns) != set(source.columns):
        raise ValueError(f"the tables differ in columns: {sorted(set(published.columns) ^ set(source.columns))}")
    others = sorted(set(source.columns) - set(key))

    def digests(table: DataFrame, side: str) -> DataFrame:
        # The digest alone does not tell NULL from no value.
        return table.select(*key, F.lit(side).alias("_side"), F.array(
            *[F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in others]).cast("array<long>").alias("_values"))

    def of(side: str, found: Callable) -> Column:
        return found(F.when(F.col("_side") == side, F.col("_values")))

    both = digests(published, "published").unionByName(digests(source, "source")).groupBy(*key).agg(
        of("published", F.count).alias("_n"), of("source", F.count).alias("_m"),
        of("published", F.max).alias("_published"), of("source", F.max).alias("_source"))
    repeated = F.raise_error(F.concat(F.lit(f"repeated key {list(key)}: "), F.to_json(F.struct(*key)))).cast("string")
    names = F.array(*[F.lit(c) for c in others]).cast("array<string>")
    changed = F.filter(names, lambda name, k: F.get("_published", k) != F.get("_source", k))
    difference = (F.when(F.greatest("_n", "_m") > 1, repeated).when(F.col("_n") == 0, "missing").when(F.col("_m") == 0, "extra")
                  .when(F.col("_published") != F.col("_source"), "changed"))
    return (both.withColumn("difference", difference).filter(F.col("difference").isNotNull())
            .select(*key, "difference", F.when(F.col("difference") == "changed", F.array_join(changed, ",")).alias("changed_columns")))


# --------------------------------------------------------------------------
# Gated suites
# --------------------------------------------------------------------------

@dataclass
class Check:
    """A named check: ``observed`` is a one-row, one-column DataFrame."""

    name: str
    observed: DataFrame
    expected: DataFrame | int


class QualityGateFailed(RuntimeError):
    def __init__(self, report: list[tuple]):
        failed = [r for r in report if not r[3]]
        super().__init__(f"{len(failed)} quality check(s) failed: {failed}")
        self.report = report


def _value(df: DataFrame, check: str, kind: str) -> DataFrame:
    c = df.columns[0]
    # max() over a one-row result keeps "no row" visible as NULL, which fails.
    return df.agg(F.max(F.col(c)).cast("bigint").alias("value")).select(
        F.lit(check).alias("check_name"), F.lit(kind).alias("kind"), "value")


REPORT_SCHEMA = "check_name string, observed bigint, expected bigint, passed boolean"


def run_suite(spark: SparkSession, checks: Sequence[Check], raise_on_failure: bool = True) -> DataFrame:
    """Evaluate every check in one job, report all of them, then fail if any failed.

    A check whose query returns no row fails; an empty suite is an error.
    """
    if not checks:
        raise ValueError("a quality suite needs at least one check")
    parts = []
    for chk in checks:
        parts.append(_value(chk.observed, chk.name, "observed"))
        if not isinstance(chk.expected, int):
            parts.append(_value(chk.expected, chk.name, "expected"))
    values = {(r["check_name"], r["kind"]): r["value"] for r in _union(parts).collect()}
    report = []
    for chk in checks:
        observed = values.get((chk.name, "observed"))
        expected = chk.expected if isinstance(chk.expected, int) else values.get((chk.name, "expected"))
        report.append((chk.name, observed, expected,
                       observed is not None and expected is not None and observed == expected))
    result = spark.createDataFrame(report, REPORT_SCHEMA)
    if raise_on_failure and not all(r[3] for r in report):
        raise QualityGateFailed(report)
    return result


def require_unique(key: Sequence[str]) -> Callable[[DataFrame], None]:
    """A pre-publish check: no key value (with no NULL part) occurs twice."""
    def check(df: DataFrame) -> None:
        dup = duplicate_keys(df, "", F.concat_ws("|", *[F.col(k).cast("string") for k in key]),
                             key).limit(1).collect()
        if dup:
            raise ValueError(f"repeated key {list(key)}: {dup[0]['key_value']}")
    return check


def require_key(key: Sequence[str]) -> Callable[[DataFrame], None]:
    """A pre-publish check in one pass: rows exist, no key part is NULL, no key repeats."""
    def check(df: DataFrame) -> None:
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        row = per_key.agg(F.sum("_n").alias("rows"), F.max("_n").alias("most"),
                          F.count_if(null_key).alias("null_keys")).first()
        if not row["rows"]:
            raise ValueError("table is empty")
        if row["null_keys"]:
            raise ValueError(f"NULL key {list(key)}")
        if row["most"] > 1:
            raise ValueError(f"repeated key {list(key)}")
    return check
