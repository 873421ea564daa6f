"""Hand-built sensor series: the worked example, window edges, gaps and NULL metrics.

Sensor names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tessera.operators.timeseries import (
    merge_partials,
    rolling_stats,
    temporal_analysis,
    window_partials,
    window_stats,
)

T0 = dt.datetime(2024, 2, 5, 8, 0, tzinfo=dt.timezone.utc)
SCHEMA = StructType(
    [StructField("sensor_id", StringType()), StructField("ts", TimestampType()), StructField("value", DoubleType())]
)


def series(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def pump_series(spark):
    """Ten-minute pressures: the pump jumps once, the valve never moves."""
    pump = [4.0, 4.0, 4.0, 4.0, 12.0, 4.0]
    rows = [(name, T0 + dt.timedelta(minutes=10 * i), value) for name, values in (("pump", pump), ("valve", [3.1] * 6))
            for i, value in enumerate(values)]
    return series(spark, rows)


def test_worked_example(spark):
    out = temporal_analysis(pump_series(spark), "ts", ["sensor_id"], "value", "10 minutes", "10 minutes", 4, 1.2)
    pump = out.where("sensor_id = 'pump'").orderBy("window_start").collect()
    assert [r.avg_metric for r in pump] == [4, 4, 4, 4, 12, 4]
    assert [r.rolling_avg for r in pump] == [4, 4, 4, 4, 6, 6]
    assert [r.rolling_sum for r in pump] == [4, 8, 12, 16, 24, 24]
    assert pump[0].rolling_stddev is None and pump[3].rolling_stddev == 0
    assert pump[4].rolling_stddev == pytest.approx(4)  # (2 * 2 * 3 + 6 * 6) / 3 = 16
    assert [r.is_outlier for r in pump] == [False, False, False, False, True, False]
    assert not any(r.is_outlier for r in out.where("sensor_id = 'valve'").collect())


def test_one_value_is_never_farther_than_the_frame_allows(spark):
    # Among n values none lies more than (n - 1) / sqrt(n) deviations from the mean: 1.5 for 4.
    out = temporal_analysis(pump_series(spark), "ts", ["sensor_id"], "value", "10 minutes", "10 minutes", 4, 1.5)
    assert out.where("is_outlier").count() == 0


def test_stuck_sensors_have_no_outliers(spark):
    stuck = spark.range(399 * 20).select(
        (F.col("id") % 399).cast("string").alias("sensor_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 399) * 3600).alias("ts"),
        (F.col("id") % 399 / 7 + 0.1).alias("value"),
    )
    out = temporal_analysis(stuck, "ts", ["sensor_id"], "value", "1 hour", None, 12, 2.0)
    assert out.count() == 399 * 20 and out.where("is_outlier").count() == 0


def test_small_deviations_around_a_large_mean_survive_merging(spark):
    rows = [(f"m{i % 5}", T0 + dt.timedelta(seconds=i), 1e6 + (0.001 if i % 2 else -0.001)) for i in range(1000)]
    parts = window_partials(series(spark, rows), "ts", ["sensor_id"], "value", "1 hour").withColumn("all", F.lit("x"))
    assert merge_partials(parts, ["all"]).first().stddev_metric == pytest.approx(0.001, rel=1e-2)


def test_window_edges_and_sliding(spark):
    rows = [("S", T0 + dt.timedelta(minutes=10), 1.0), ("S", T0 + dt.timedelta(minutes=3), 2.0), ("S", None, 9.0)]
    tumbling = window_stats(series(spark, rows), "ts", ["sensor_id"], "value", "10 minutes").orderBy("window_start").collect()
    # An event exactly on a window end belongs to the next window; NULL times are dropped.
    assert [(r.window_start.minute, r.sum_metric) for r in tumbling] == [(0, 2.0), (10, 1.0)]
    sliding = window_stats(series(spark, rows), "ts", ["sensor_id"], "value", "10 minutes", "5 minutes")
    assert sum(r.sum_metric for r in sliding.collect()) == 2 * 3.0


def test_gaps_and_null_metrics(spark):
    rows = [
        ("S", T0, 1.0),
        ("S", T0 + dt.timedelta(hours=5), None),  # a window whose metric is all NULL
        ("S", T0 + dt.timedelta(hours=9), float("nan")),
        ("S", T0 + dt.timedelta(hours=10), 3.0),
    ]
    stats = window_stats(series(spark, rows), "ts", ["sensor_id"], "value", "1 hour")
    rolled = rolling_stats(stats, ["sensor_id"], 2).orderBy("window_start").collect()
    assert len(rolled) == 4
    assert rolled[1].avg_metric is None and rolled[1].sum_metric is None and rolled[1].rolling_avg == 1.0
    assert rolled[2].rolling_avg is None  # two NULL windows fill the frame
    assert rolled[3].rolling_avg == 3.0 and rolled[3].rolling_sum == 3.0  # the frame reaches across the gap


def test_rolling_frame_must_hold_a_window(spark):
    with pytest.raises(ValueError):
        rolling_stats(window_stats(pump_series(spark), "ts", ["sensor_id"], "value", "10 minutes"), ["sensor_id"], 0)


def test_partials_merge_to_the_direct_statistics(spark):
    rows = [(f"S{i % 3}", T0 + dt.timedelta(minutes=7 * i), float(i * i % 17)) for i in range(60)]
    df = series(spark, rows).withColumn("group", (F.col("sensor_id") != "S0").cast("string"))
    direct = {
        (r.group, r.window_start): r
        for r in window_stats(df, "ts", ["group"], "value", "1 hour").collect()
    }
    merged = merge_partials(window_partials(df, "ts", ["sensor_id", "group"], "value", "1 hour"), ["group"]).collect()
    assert len(merged) == len(direct)
    for r in merged:
        d = direct[(r.group, r.window_start)]
        assert r.avg_metric == pytest.approx(d.avg_metric)
        assert r.sum_metric == pytest.approx(d.sum_metric)
        assert (r.stddev_metric is None) == (d.stddev_metric is None)
        if d.stddev_metric is not None:
            assert r.stddev_metric == pytest.approx(d.stddev_metric, abs=1e-9)


def test_date_times_are_midnight_utc(spark):
    df = spark.createDataFrame([("EUR", dt.date(2024, 1, 2), 5.0)], "currency string, txn_date date, amount double")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        stats = window_stats(df, "txn_date", ["currency"], "amount", "1 day")
        row = stats.select(F.unix_seconds("window_start").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.s == int(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc).timestamp())
