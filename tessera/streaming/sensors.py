"""Sensor window statistics and outlier flags kept current over a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from tessera.functions.money import nan_to_null
from tessera.operators.timeseries import flag_outliers, rolling_stats
from tessera.sources.tables import READING_SCHEMA
from tessera.streaming.common import current_rows, read_stream, start, write_updates

STATS_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("avg_metric", DoubleType(), True),
        StructField("sum_metric", DoubleType(), True),
        StructField("stddev_metric", DoubleType(), True),
    ]
)
_WINDOW = ["sensor_id", "window_start"]


def _window_aggregate(readings: DataFrame, duration: str) -> DataFrame:
    w = F.window("ts", duration)
    return (
        readings.where(F.col("ts").isNotNull())
        .select("sensor_id", w.alias("_w"), nan_to_null("value").alias("_m"))
        .groupBy("sensor_id", "_w")
        .agg(F.avg("_m").alias("avg_metric"), F.sum("_m").alias("sum_metric"), F.stddev_samp("_m").alias("stddev_metric"))
        .select("sensor_id", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                "avg_metric", "sum_metric", "stddev_metric")
    )


def start_window_stats_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    duration: str = "15 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Per sensor and window: average, sum and sample deviation, updated as readings arrive.

    Without a watermark every reading counts however late it arrives; the state holds one
    row per (sensor, window), the size of the result itself. Each micro-batch writes the
    windows it changed.
    """
    stats = _window_aggregate(read_stream(spark, source_dir, READING_SCHEMA), duration)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, output_dir, batch_id, STATS_SCHEMA, _WINDOW)

    return start(stats, checkpoint_dir, publish, output_mode="update", available_now=available_now)


def window_stats_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current statistics: the newest version of every (sensor, window)."""
    return current_rows(spark, output_dir, STATS_SCHEMA, _WINDOW)


def start_outlier_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    duration: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the window statistics that ``outlier_result`` flags, however late readings arrive.

    A late reading changes its window and so the baseline of later ones; the flags are
    therefore computed from the current windows when they are asked for.
    """
    return start_window_stats_stream(spark, source_dir, checkpoint_dir, output_dir, duration, available_now)


def outlier_result(spark: SparkSession, output_dir: str, n: int = 12, threshold: float = 2.0) -> DataFrame:
    """Every window so far with its rolling baseline over ``n`` windows and outlier flag."""
    return flag_outliers(rolling_stats(window_stats_result(spark, output_dir), ["sensor_id"], n), threshold)
