"""Load modes as pure ``(target, batch) -> DataFrame`` functions.

Parquet tables cannot be updated in place, so every mode computes the new
contents of the table; the caller publishes them as a new version (see
:mod:`starling.sinks.tables`) while the old version stays readable.

``order`` lists the batch's ordering columns ("first" and "last" need an
explicit order: Spark rows have no arrival order).  Columns whose names
start with ``_`` are ordering helpers and are dropped from the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from starling.operators.keyed import first_per_key, last_per_key

MODES = ("append", "replace", "delete_insert", "insert_ignore", "upsert_columns",
         "last_write_wins")


def _visible(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


def _keys(key: Sequence[str] | str | None) -> list[str]:
    if not key:
        raise ValueError("this load mode needs a key")
    return [key] if isinstance(key, str) else list(key)


def load_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row and every batch row; duplicates kept."""
    cols = _visible(target)
    return target.select(*cols).unionByName(batch.select(*cols))


def load_replace(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Exactly the batch rows."""
    return batch.select(*_visible(target))


def load_delete_insert(target: DataFrame, batch: DataFrame, key) -> DataFrame:
    """Target rows whose key is not in the batch, plus the whole batch."""
    k = _keys(key)
    cols = _visible(target)
    kept = target.join(batch.select(*k).distinct(), k, "left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def load_insert_ignore(target: DataFrame, batch: DataFrame, key, order: Sequence[str]) -> DataFrame:
    """Target unchanged plus, per new key, its first batch row by ``order``."""
    k = _keys(key)
    cols = _visible(target)
    new = batch.join(target.select(*k).distinct(), k, "left_anti")
    values = [c for c in cols if c not in k]
    firsts = first_per_key(new, k, list(order) + values, values)
    return target.select(*cols).unionByName(firsts.select(*cols))


def load_upsert_columns(target: DataFrame, batch: DataFrame, key, update: Sequence[str],
                        newer: str, order: Sequence[str]) -> DataFrame:
    """Insert new keys; for known keys take only ``update`` columns from the newest
    batch row, and only when its ``newer`` column is later than the target's."""
    k = _keys(key)
    cols = _visible(target)
    values = [c for c in cols if c not in k]
    newest = last_per_key(batch, k, list(order) + values, values)
    t = target.select(*cols).alias("t")
    n = newest.alias("n")
    joined = t.join(n, k, "full")
    take_update = F.col(f"n.{newer}") > F.col(f"t.{newer}")
    out = []
    for c in values:
        if c in update:
            chosen = F.when(F.col(f"t.{k[0]}").isNull(), F.col(f"n.{c}")) \
                .when(F.col(f"n.{k[0]}").isNull(), F.col(f"t.{c}")) \
                .when(take_update, F.col(f"n.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            chosen = F.when(F.col(f"t.{k[0]}").isNull(), F.col(f"n.{c}")).otherwise(F.col(f"t.{c}"))
        out.append(chosen.alias(c))
    key_cols = [F.coalesce(F.col(f"t.{c}"), F.col(f"n.{c}")).alias(c) for c in k]
    return joined.select(*key_cols, *out).select(*cols)


def load_last_write_wins(target: DataFrame, batch: DataFrame, key, newer: str,
                         order: Sequence[str]) -> DataFrame:
    """Per key, the whole row with the greatest ``newer``; a batch row wins a tie
    with the target, and batch rows tie-break on ``order`` (descending)."""
    k = _keys(key)
    cols = _visible(target)
    values = [c for c in cols if c not in k]
    helpers = [c for c in order if c.startswith("_")]
    t = target.select(*cols, F.lit(0).alias("_from_batch"),
                      *[F.lit(None).cast(batch.schema[h].dataType).alias(h) for h in helpers])
    b = batch.select(*cols, F.lit(1).alias("_from_batch"), *helpers)
    both = t.unionByName(b)
    latest = last_per_key(both, k, [newer, "_from_batch"] + list(order) + values, values)
    return latest.select(*cols)


def load(mode: str, target: DataFrame, batch: DataFrame, key=None, **options) -> DataFrame:
    """Dispatch on ``mode``; an unknown mode or a keyed mode without a key raises."""
    if mode == "append":
        return load_append(target, batch)
    if mode == "replace":
        return load_replace(target, batch)
    if mode == "delete_insert":
        return load_delete_insert(target, batch, key)
    if mode == "insert_ignore":
        return load_insert_ignore(target, batch, key, options.get("order", ()))
    if mode == "upsert_columns":
        return load_upsert_columns(target, batch, key, options["update"], options["newer"],
                                   options.get("order", ()))
    if mode == "last_write_wins":
        return load_last_write_wins(target, batch, key, options["newer"], options.get("order", ()))
    raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")


def delete_by_keys(target: DataFrame, keys: DataFrame, key) -> DataFrame:
    """Target rows whose key is not among ``keys``; absent keys are no error."""
    k = _keys(key)
    return target.join(keys.select(*k).distinct(), k, "left_anti")
