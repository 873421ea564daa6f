"""Sensor analyses against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, run_sql
from tessera.plans import jobs
from tessera.plans import sensors as plans
from tessera.sources.tables import read_table

T0 = dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)

CASES = [
    ("sensor_window_stats", plans.sensor_window_stats, plans.SENSOR_WINDOW_STATS_SQL),
    ("sensor_window_stats_sliding", plans.sensor_window_stats_sliding, plans.SENSOR_WINDOW_STATS_SLIDING_SQL),
    ("temporal_analysis", plans.sensor_temporal_analysis, plans.TEMPORAL_ANALYSIS_SQL),
    ("sensor_outliers_sliding", plans.sensor_outliers_sliding, plans.SENSOR_OUTLIERS_SLIDING_SQL),
    ("enrich_sensor_chain", plans.enrich_sensor_chain, plans.ENRICH_SENSOR_CHAIN_SQL),
    ("sensor_hourly_stats_by_region", plans.sensor_hourly_stats_by_region, plans.SENSOR_HOURLY_STATS_BY_REGION_SQL),
    ("sensor_outliers_by_site", plans.sensor_outliers_by_site, plans.SENSOR_OUTLIERS_BY_SITE_SQL),
    ("sensor_feed", jobs.sensor_feed_reconcile_job, jobs.SENSOR_FEED_SQL),
    ("sensor_resent_readings", plans.sensor_resent_readings, plans.SENSOR_RESENT_READINGS_SQL),
    ("sensor_hourly_series", plans.sensor_hourly_series, plans.SENSOR_HOURLY_SERIES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, any_tables_dir, name, query, sql):
    assert_same_rows(query(spark, any_tables_dir), run_sql(any_tables_dir, sql), rel=1e-7, abs_tol=1e-6)


def test_hourly_outliers(spark, any_tables_dir):
    result = plans.sensor_hourly_outliers(read_table(spark, any_tables_dir, "sensor_readings"))
    assert_same_rows(result, run_sql(any_tables_dir, plans.SENSOR_HOURLY_OUTLIERS_SQL), rel=1e-7, abs_tol=1e-6)


def test_one_odd_hour_of_a_site(spark, scratch_dir):
    """Two pressure sensors of one plant, made up for the test: one of 30 hours is far off."""
    hours = range(30)
    rows = [(name, T0 + dt.timedelta(hours=h), (50.0 if h == 28 else 10.0) + shift) for h in hours for name, shift in (("a", -1), ("b", 1))]
    spark.createDataFrame(rows, "sensor_id string, ts timestamp, value double").write.parquet(f"{scratch_dir}/sensor_readings.parquet")
    sensors = [(name, "north", "pressure", "bar", T0.date()) for name in "ab"]
    sensors = spark.createDataFrame(sensors, "sensor_id string, site_code string, kind string, unit string, installed_on date")
    sensors.write.parquet(f"{scratch_dir}/sensors.parquet")
    found = plans.sensor_outliers_by_site(spark, scratch_dir).orderBy("window_start").collect()
    assert [(r.site_code, r.kind, r.avg_metric, r.sum_metric) for r in found] == [
        ("north", "pressure", 50.0 if h == 28 else 10.0, 100.0 if h == 28 else 20.0) for h in hours
    ]
    assert found[5].stddev_metric == pytest.approx(2**0.5)
    # 24 hours with one at 50: mean 10 + 40 / 24, and the squares add up to 1600 * 23 / 24.
    assert found[28].rolling_avg == pytest.approx(10 + 40 / 24)
    assert found[28].rolling_stddev == pytest.approx((1600 / 24) ** 0.5)
    assert [h for h in hours if found[h].is_outlier] == [28]
