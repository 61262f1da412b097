"""Pick one row per key, deterministically.

Spark rows have no arrival order, so "first" and "last" always name their
ordering columns.  The pick is an aggregation of a struct whose leading
fields are the ordering columns: it aggregates partially on the map side,
so a key holding a large share of the rows (one very active user, one
popular song) is reduced before the shuffle instead of landing whole in
one task, as a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
          values: Sequence[str], agg) -> DataFrame:
    order_fields = [_as_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    value_fields = [F.col(v).alias(v) for v in values]
    key_cols = [_as_col(k) for k in keys]
    picked = df.groupBy(*key_cols).agg(agg(F.struct(*order_fields, *value_fields)).alias("_pick"))
    out_keys = [F.col(k) for k in picked.columns if k != "_pick"]
    return picked.select(*out_keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                  values: Sequence[str]) -> DataFrame:
    """Per key, ``values`` from the row that sorts first by ``order`` (NULLs first)."""
    return _pick(df, keys, order, values, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                 values: Sequence[str]) -> DataFrame:
    """Per key, ``values`` from the row that sorts last by ``order`` (NULLs lowest)."""
    return _pick(df, keys, order, values, F.max)