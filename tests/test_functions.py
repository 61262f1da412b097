"""Scalar column functions against known values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starling.functions import columns as C


def _one(spark, expr, value=None, dtype="bigint"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("r")).first()["r"]


def test_epoch_millis_keeps_milliseconds(spark):
    assert _one(spark, C.epoch_millis_ntz, 1541106106796) == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)


def test_epoch_seconds_cuts_to_whole_seconds(spark):
    assert _one(spark, C.epoch_seconds_ntz, 1541106106796) == dt.datetime(2018, 11, 1, 21, 1, 46)


def test_epoch_decoding_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _one(spark, C.epoch_millis_ntz, 1541106106796) == \
            dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_parts_iso_week_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 1),), (dt.datetime(2018, 12, 31),),
                                (dt.datetime(2018, 11, 25),)], "t timestamp_ntz")
    rows = df.select(*[v.alias(k) for k, v in C.calendar_parts(F.col("t")).items()]).collect()
    assert rows[0]["week"] == 44 and rows[1]["week"] == 1 and rows[1]["year"] == 2018
    assert rows[2]["weekday"] == 1  # Sunday
    assert df.select(C.weekday_number(F.col("t"), "monday0").alias("w")).collect()[2]["w"] == 6
    assert df.select(C.weekday_number(F.col("t"), "sunday0").alias("w")).collect()[2]["w"] == 0


def test_sas_dates(spark):
    df = spark.createDataFrame([(20545.0,), (None,), (0.0,), (-1.0,)], "d double")
    got = [r[0] for r in df.select(C.sas_date("d")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(9999, 9, 9), dt.date(9999, 9, 9), dt.date(1959, 12, 31)]


def test_digits_to_long(spark):
    df = spark.createDataFrame([("39",), ("",), ("x1",), (None,), ("99999999999999999999",)], "u string")
    assert [r[0] for r in df.select(C.digits_to_long("u")).collect()] == [39, None, None, None, None]


def test_whole_number_text(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.5",), ("abc",), (None,)], "e string")
    assert [r[0] for r in df.select(C.whole_number_to_int("e")).collect()] == [12, 12, None, None, None]


def test_session_hash_key_matches_known_digest(spark):
    df = spark.createDataFrame([(139, dt.datetime(2018, 11, 1, 21, 1, 46))], "s long, t timestamp_ntz")
    got = df.select(C.session_hash_key(F.col("s"), F.col("t"))).first()[0]
    assert got == "e30eb65b5ce5534fed9764a7996916ec"


def test_row_key_is_null_aware_and_unambiguous(spark):
    cols = [("a", "string"), ("b", "string")]
    df = spark.createDataFrame([("x|", "y"), ("x", "|y"), (None, "y"), ("\\N", "y"), ("x|", "y")],
                               "a string, b string")
    keys = [r[0] for r in df.select(C.row_key(cols)).collect()]
    assert len(set(keys[:4])) == 4 and keys[0] == keys[4]


def test_decimal_narrowing_rounds_half_up(spark):
    df = spark.createDataFrame([(218.5,)], "d double")
    assert int(df.select(F.col("d").cast("decimal(18,0)")).first()[0]) == 219
