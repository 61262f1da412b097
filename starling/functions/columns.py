"""Column expressions: time decoding, calendar parts, text parsing and keys.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

__all__ = [
    "epoch_millis_ntz", "epoch_seconds_ntz", "calendar_parts", "weekday_number",
    "format_seconds", "sas_date", "SAS_MISSING_DATE", "digits_to_long", "is_digits",
    "whole_number_to_int", "row_key", "session_hash_key",
    "epoch_millis_of", "file_date_of", "number_text",
]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The date a missing or zero SAS day number decodes to.
SAS_MISSING_DATE = _dt.date(9999, 9, 9)


def epoch_millis_ntz(col: str | Column) -> Column:
    """Epoch milliseconds -> UTC ``timestamp_ntz`` keeping the milliseconds.

    Independent of the session time zone: the value is added to the epoch
    as a wall-clock interval.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, F.expr(_EPOCH_NTZ))


def epoch_seconds_ntz(col: str | Column) -> Column:
    """Epoch milliseconds -> UTC ``timestamp_ntz`` cut to whole seconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("SECOND", F.floor(c / 1000), F.expr(_EPOCH_NTZ))


def epoch_millis_of(ts: _dt.datetime | _dt.date) -> int:
    """Epoch milliseconds of a naive UTC datetime or a date (for scan filters)."""
    if not isinstance(ts, _dt.datetime):
        ts = _dt.datetime(ts.year, ts.month, ts.day)
    return int((ts - _dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def weekday_number(ts: Column, convention: str = "sunday1") -> Column:
    """Day of week: ``sunday1`` (Sunday=1..Saturday=7), ``sunday0`` or ``monday0``."""
    if convention == "sunday1":
        return F.dayofweek(ts)
    if convention == "sunday0":
        return F.dayofweek(ts) - 1
    if convention == "monday0":
        return F.weekday(ts)
    raise ValueError(f"unknown weekday convention: {convention}")


def calendar_parts(ts: Column, weekday: str = "sunday1") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday_number(ts, weekday),
    }


def format_seconds(ts: Column) -> Column:
    """Timestamp -> ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def sas_date(days: str | Column, missing=SAS_MISSING_DATE, zero_is_missing: bool = True) -> Column:
    """SAS day number (days after 1960-01-01) -> date.

    NULL, and by default 0, decode to ``missing``; negative numbers are real
    dates before 1960.
    """
    c = F.col(days) if isinstance(days, str) else days
    as_int = F.floor(c).cast("int")
    decoded = F.date_add(F.lit(_dt.date(1960, 1, 1)), as_int)
    absent = c.isNull() | (c == 0) if zero_is_missing else c.isNull()
    fallback = F.lit(missing) if missing is not None else F.lit(None).cast("date")
    return F.when(absent, fallback).otherwise(decoded)


def digits_to_long(col: str | Column) -> Column:
    """Text of ASCII digits -> bigint; anything else, or a number too long for one -> NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))


def is_digits(col: str | Column) -> Column:
    """Whether text is a number that :func:`digits_to_long` can convert."""
    return digits_to_long(col).isNotNull()


def whole_number_to_int(col: str | Column) -> Column:
    """Numeric text -> int when it denotes a whole number (``12`` or ``12.0``)."""
    c = F.col(col) if isinstance(col, str) else col
    d = F.trim(c).try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def number_text(col: str | Column) -> Column:
    """A double holding a whole number -> its text without decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))


def file_date_of(path: str | Column) -> Column:
    """The ``yyyy-mm-dd`` date written in a delivered file's name."""
    c = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def _escaped(c: Column) -> Column:
    # Backslash-escape the separator so the encoding is unambiguous; NULL -> \N.
    return F.coalesce(F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")),
                      F.lit("\\N"))


def _key_text(c: Column, dtype: str) -> Column:
    if dtype == "double":
        # Whole part and fraction in steps of 2^-60: no rounding, and identical on every engine.
        fraction = F.floor((c - F.floor(c)) * (1 << 60))
        return F.when(F.isnan(c), "NaN").otherwise(
            F.concat(F.floor(c).cast("string"), F.lit("."), fraction.cast("string")))
    if dtype == "string":
        return c
    return c.cast("string")


def row_key(cols: list[tuple[str, str]]) -> Column:
    """MD5 text key over the given (column, type) pairs, NULL-aware and stable.

    Two rows get the same key exactly when they agree in every listed
    column, so a replayed or re-delivered row
    always maps to the same key.
    """
    parts = [_escaped(_key_text(F.col(name), dtype)) for name, dtype in cols]
    return F.md5(F.concat_ws("|", *parts))


def session_hash_key(session_id: Column, start_time: Column) -> Column:
    """MD5 of session id and second-precision start time, with no separator."""
    return F.md5(F.concat(session_id.cast("string"), format_seconds(start_time)))
