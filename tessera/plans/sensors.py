"""Sensor analyses over ``sensor_readings``, ``sensors`` and ``sites``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import nan_to_null
from tessera.operators import asof, levels
from tessera.operators.joins import Lookup, enrich, small_lookup_join
from tessera.operators.timeseries import (
    analyze_stats,
    merge_partials,
    temporal_analysis,
    window_partials,
    window_stats,
)
from tessera.operators.timegrid import hourly_series
from tessera.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def sensor_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, sum and sample deviation per sensor and 15-minute window."""
    return window_stats(_readings(spark, tables_dir), "ts", ["sensor_id"], "value", "15 minutes")


def sensor_window_stats_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same over 1-hour windows starting every 15 minutes (each reading in four)."""
    return window_stats(_readings(spark, tables_dir), "ts", ["sensor_id"], "value", "1 hour", "15 minutes")


def sensor_temporal_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute windows, three-window baseline, threshold 1, per sensor."""
    return temporal_analysis(_readings(spark, tables_dir), "ts", ["sensor_id"], "value", "5 minutes", "5 minutes", 3, 1.0)


def sensor_outliers_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier flags per sensor over 1-hour windows every 15 minutes, 8-window baseline."""
    return temporal_analysis(
        _readings(spark, tables_dir), "ts", ["sensor_id"], "value", "1 hour", "15 minutes", 8, 2.5
    )


def sensor_hourly_outliers(readings: DataFrame) -> DataFrame:
    """Hourly statistics, 12-hour baseline and outlier flags (threshold 2) per sensor."""
    return temporal_analysis(readings, "ts", ["sensor_id"], "value", "1 hour", "1 hour", 12, 2.0)


def sensor_resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a sensor sent more than once within the same UTC second (re-sends arrive with
    a slightly different time): per sensor and second, ``readings`` sent, ``distinct_values``
    among the numeric ones (NaN counts as missing; more than one means a correction) and the
    smallest and largest value. One partial aggregation per (sensor, second); no per-sensor
    sort, so a sensor sending a large share of all readings costs no more than any other."""
    readings = _readings(spark, tables_dir).select(
        "sensor_id",
        F.timestamp_seconds(F.floor(F.unix_micros("ts") / 1_000_000)).alias("second_start"),
        nan_to_null("value").alias("value"),
    )
    per_second = readings.groupBy("sensor_id", "second_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return per_second.where(F.col("readings") > 1)


def site_readings_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the latest one that another sensor at its site had taken by then."""
    return asof.latest_from_others(_readings(spark, tables_dir), read_table(spark, tables_dir, "sensors"))


def sensor_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sensor's level changed for good, and its levels."""
    return levels.level_shifts(_readings(spark, tables_dir))


def enrich_sensor_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its registry entry, then its plant (by the site code the registry
    brought in). The registry grows with the fleet and is joined with the balanced join; the
    plant list is fixed and broadcast."""
    return enrich(
        _readings(spark, tables_dir),
        [
            Lookup(read_table(spark, tables_dir, "sensors"), ["sensor_id"]),
            Lookup(read_table(spark, tables_dir, "sites"), ["site_code"], broadcast=True),
        ],
    )


def _hourly_partials_with_registry(spark: SparkSession, tables_dir: str, registry_cols: list[str]) -> DataFrame:
    """Per sensor and hour, mergeable statistic parts, with registry columns attached.

    Readings are reduced per (sensor, hour) first, so the registry join sees one row per
    sensor-hour instead of one per reading, and a sensor holding many readings costs no
    more in the join than any other.
    """
    partials = window_partials(_readings(spark, tables_dir), "ts", ["sensor_id"], "value", "1 hour")
    registry = read_table(spark, tables_dir, "sensors").select("sensor_id", *registry_cols)
    return partials.join(registry, "sensor_id", "left")


def sensor_hourly_stats_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics per region and sensor kind, through the registry and plant lookups."""
    parts = _hourly_partials_with_registry(spark, tables_dir, ["kind", "site_code"])
    sites = read_table(spark, tables_dir, "sites").select("site_code", "region")
    with_region = small_lookup_join(parts, sites, ["site_code"])
    return merge_partials(with_region, ["region", "kind"])


def sensor_outliers_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly outlier flags per plant and sensor kind (24-hour baseline, threshold 3)."""
    parts = _hourly_partials_with_registry(spark, tables_dir, ["site_code", "kind"])
    stats = merge_partials(parts, ["site_code", "kind"])
    return analyze_stats(stats, ["site_code", "kind"], 24, 3.0)


def sensor_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's readings brought onto full UTC hours, so that sensors compare hour by hour.
    Gaps of more than a day stay open."""
    return hourly_series(_readings(spark, tables_dir), "sensor_id", "ts", "value", max_gap_hours=24)


# --- reference SQL (DuckDB dialect) --------------------------------------------------------


def window_stats_sql(source: str, time_expr: str, groups: list[str], metric: str, duration_s: int, slide_s: int) -> str:
    """Per group and window statistics over half-open windows aligned to the epoch."""
    dur, sl = duration_s * 1_000_000, slide_s * 1_000_000
    copies = -(-duration_s // slide_s)
    g = ", ".join(groups)
    gsel = f"{g}, " if groups else ""
    return f"""
SELECT {gsel}make_timestamp(ws) AS window_start, make_timestamp(ws + {dur}) AS window_end,
       avg(m) AS avg_metric, sum(m) AS sum_metric, stddev_samp(m) AS stddev_metric
FROM (SELECT {gsel}m, (us // {sl}) * {sl} - k * {sl} AS ws, us
      FROM (SELECT {gsel}epoch_us({time_expr}) AS us,
                   CAST(CASE WHEN isnan({metric}) THEN NULL ELSE {metric} END AS DOUBLE) AS m
            FROM {source} WHERE {time_expr} IS NOT NULL) s
      CROSS JOIN range(0, {copies}) t(k))
WHERE ws + {dur} > us
GROUP BY ALL
"""


def outliers_sql(stats: str, groups: list[str], n: int, threshold: float | None) -> str:
    part = f"PARTITION BY {', '.join(groups)} " if groups else ""
    flag = (
        f", coalesce(abs(avg_metric - rolling_avg) > {threshold} * rolling_stddev, false) AS is_outlier"
        if threshold is not None
        else ""
    )
    return f"""
SELECT *{flag} FROM (
  SELECT *, avg(avg_metric) OVER f AS rolling_avg, sum(sum_metric) OVER f AS rolling_sum,
         stddev_samp(avg_metric) OVER f AS rolling_stddev
  FROM ({stats}) WINDOW f AS ({part}ORDER BY window_start ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW))
"""


SENSOR_WINDOW_STATS_SQL = window_stats_sql("sensor_readings", "ts", ["sensor_id"], "value", 900, 900)
SENSOR_WINDOW_STATS_SLIDING_SQL = window_stats_sql("sensor_readings", "ts", ["sensor_id"], "value", 3600, 900)
TEMPORAL_ANALYSIS_SQL = outliers_sql(
    window_stats_sql("sensor_readings", "ts", ["sensor_id"], "value", 300, 300), ["sensor_id"], 3, 1.0
)
SENSOR_OUTLIERS_SLIDING_SQL = outliers_sql(
    window_stats_sql("sensor_readings", "ts", ["sensor_id"], "value", 3600, 900), ["sensor_id"], 8, 2.5
)
SENSOR_HOURLY_OUTLIERS_SQL = outliers_sql(
    window_stats_sql("sensor_readings", "ts", ["sensor_id"], "value", 3600, 3600), ["sensor_id"], 12, 2.0
)

ENRICH_SENSOR_CHAIN_SQL = """
SELECT r.sensor_id, make_timestamp(epoch_us(r.ts)) AS ts, r.value, s.site_code, s.kind, s.unit, s.installed_on,
       t.site_name, t.city, t.region
FROM sensor_readings r
LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
LEFT JOIN sites t ON s.site_code = t.site_code
"""

_READINGS_WITH_REGISTRY = """
(SELECT r.ts, r.value, s.kind, s.site_code, t.region FROM sensor_readings r
 LEFT JOIN sensors s ON r.sensor_id = s.sensor_id LEFT JOIN sites t ON s.site_code = t.site_code)
"""

SENSOR_HOURLY_STATS_BY_REGION_SQL = window_stats_sql(_READINGS_WITH_REGISTRY, "ts", ["region", "kind"], "value", 3600, 3600)

SENSOR_OUTLIERS_BY_SITE_SQL = outliers_sql(
    window_stats_sql(_READINGS_WITH_REGISTRY, "ts", ["site_code", "kind"], "value", 3600, 3600),
    ["site_code", "kind"],
    24,
    3.0,
)

SENSOR_RESENT_READINGS_SQL = """
SELECT sensor_id, make_timestamp(us // 1000000 * 1000000) AS second_start, count(*) AS readings,
       count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value
FROM (SELECT sensor_id, epoch_us(ts) AS us, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
      FROM sensor_readings)
GROUP BY sensor_id, us // 1000000 HAVING count(*) > 1
"""

SENSOR_HOURLY_SERIES_SQL = """
WITH readings AS (
  SELECT sensor_id, epoch_us(ts) AS us, avg(value) AS v FROM sensor_readings WHERE isfinite(value) GROUP BY ALL),
steps AS (
  SELECT *, lead(us) OVER w AS next_us, lead(v) OVER w AS next_v
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY us)),
inside AS (
  SELECT *, unnest(range((us // 3600000000 + 1) * 3600000000, next_us, 3600000000)) AS h
  FROM steps WHERE next_us - us <= 86400000000)
SELECT sensor_id, make_timestamp(us) AS hour, v AS value, 0.0::DOUBLE AS gap_seconds
FROM readings WHERE us % 3600000000 = 0
UNION ALL
SELECT sensor_id, make_timestamp(h), v + (next_v - v) * (h - us) / (next_us - us), (next_us - us) / 1e6 FROM inside
"""

SITE_READINGS_ASOF_SQL = """
WITH t AS (SELECT r.*, site_code, row_number() OVER () AS id FROM sensor_readings r LEFT JOIN sensors USING (sensor_id)),
g AS (SELECT site_code, sensor_id AS other_sensor_id, ts AS other_ts, max(value) AS other_value
      FROM t WHERE isfinite(value) AND site_code IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT a.id, a.sensor_id, a.ts, b.other_sensor_id FROM t a
      JOIN (SELECT DISTINCT site_code, other_sensor_id FROM g) b ON a.site_code = b.site_code AND a.sensor_id <> b.other_sensor_id),
m AS (SELECT p.id, g.other_sensor_id, g.other_ts, g.other_value FROM p ASOF JOIN g ON p.other_sensor_id = g.other_sensor_id AND p.ts >= g.other_ts)
SELECT t.sensor_id, t.ts, t.value, other_sensor_id, other_ts, other_value
FROM t LEFT JOIN (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY other_ts DESC, other_sensor_id) = 1) USING (id)
"""
