"""Hourly series of small hand-built readings. Sensor names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.timegrid import hourly_series

DAY = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
SCHEMA = "sensor_id string, ts timestamp, value double"


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def grid(spark, rows):
    found = hourly_series(spark.createDataFrame(rows, SCHEMA), "sensor_id", "ts", "value")
    hours = found.selectExpr("sensor_id", "unix_seconds(hour) as s", "value", "gap_seconds").collect()
    return {(r.sensor_id, (r.s - DAY.timestamp()) / 3600): (r.value, r.gap_seconds) for r in hours}


def test_hours_between_readings_lie_on_the_line(spark):
    found = grid(spark, [("A", at(0.5), 10.0), ("A", at(0.75), 20.0), ("A", at(2.75), 60.0), ("A", at(3), 8.0)])
    assert found == {
        ("A", 1): (pytest.approx(25.0), 7200.0),
        ("A", 2): (pytest.approx(45.0), 7200.0),
        ("A", 3): (8.0, 0.0),
    }


def test_long_gaps_stay_open(spark):
    rows = [("A", at(0), 1.0), ("A", at(24), 25.0), ("A", at(48.001), 0.0), ("B", at(5), 7.0), ("B", at(60), 9.0)]
    found = grid(spark, rows)
    assert {hour for name, hour in found if name == "A"} == set(range(25))
    assert found["A", 6] == (pytest.approx(7.0), 86400.0)
    assert {k: v for k, v in found.items() if k[0] == "B"} == {("B", 5): (7.0, 0.0), ("B", 60): (9.0, 0.0)}


def test_readings_at_one_time_count_once_and_unusable_ones_not_at_all(spark):
    rows = [("A", at(1), 2.0), ("A", at(1), 2.0), ("A", at(1), 8.0), ("A", at(1.5), float("nan"))]
    rows += [("A", at(1.6), None), ("A", at(1.7), float("inf")), ("A", None, 3.0), ("A", at(2.5), 4.0)]
    assert grid(spark, rows) == {("A", 1): (4.0, 0.0), ("A", 2): (pytest.approx(4.0), 5400.0)}


def test_no_readings(spark):
    assert grid(spark, []) == {}
