"""Column helpers: exact money sums, half-up cents, UTC calendar fields."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.money import exact_sum, nan_to_null, to_cents
from tessera.functions.utc import midnight_utc, utc_day_text, utc_hour, utc_minute_start


def test_exact_sum_keeps_float_noise_and_rounds_half_up(spark):
    df = spark.createDataFrame(
        [("a", 1234.5600000001), ("a", 0.0049999999), ("b", 0.1), ("b", 0.2), ("b", 0.005), ("c", float("nan")), ("c", None)],
        "k string, amount double",
    )
    out = {r.k: r.total for r in df.groupBy("k").agg(to_cents(exact_sum("amount")).alias("total")).collect()}
    # a: 1234.5650000000 exactly, so half up gives .57; b: 0.305 exactly gives 0.31.
    assert out == {"a": 1234.57, "b": 0.31, "c": None}


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, None, 1.5]


def test_utc_fields(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc),), (dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    rows = df.select(
        utc_hour("ts").alias("h"), utc_day_text("ts").alias("d"), F.unix_seconds(utc_minute_start("ts")).alias("m")
    ).collect()
    assert (rows[0].h, rows[0].d, rows[0].m % 60) == (23, "2024-03-01", 0)
    assert (rows[1].h, rows[1].d) == (23, "1969-12-31")  # before the epoch as well
    day = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date").select(F.unix_seconds(midnight_utc("d"))).first()[0]
    assert day == int(dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc).timestamp())


def test_an_amount_that_does_not_fit_is_an_error(spark):
    for amount in ("1e20", "double('infinity')"):
        with pytest.raises(Exception, match="too large"):
            spark.sql(f"SELECT double({amount}) AS a").select(exact_sum("a")).collect()
