"""Run reference SQL in DuckDB over a landing folder and compare with Spark.

Used by the test-suite: each report that can be stated in SQL carries a
``*_SQL`` constant next to its code, and the comparison here checks the
Spark result against it, ignoring row order and tolerating float noise.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

from starling.schemas import RAW_TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """True when ``spark_df`` and the DuckDB result hold the same rows."""
    scols = spark_df.columns
    srows = normalise(spark_df.collect())
    dcols, drows = duckdb_rows(root, sql)
    drows = normalise(drows)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: spark={scols} duckdb={dcols}"
    if srows == drows:
        return True, f"{len(srows)} rows equal"
    missing = [r for r in drows if r not in set(srows)][:3]
    extra = [r for r in srows if r not in set(drows)][:3]
    return False, (f"spark {len(srows)} rows, duckdb {len(drows)} rows; "
                   f"only in duckdb: {missing}; only in spark: {extra}")
