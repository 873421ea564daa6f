"""Stored daily summaries of the access log that answer questions over any range of days.

Each day keeps two sketches of bounded size: one of its response sizes (for quantiles) and one of its
client addresses (for distinct counts). Sketches of several days, or of several batches of one
day, merge into that of all their rows, so a new range or a late batch reads no log line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.accesslog import response_bytes
from tessera.functions.utc import utc_date

#: Quantiles are off by about 0.2 % of all rows at this size (some ten kilobytes a day).
QUANTILE_SIZE = 2000
#: 2**14 registers: distinct counts have a standard error of 0.8 %.
COUNT_BITS = 14
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_days(clean: DataFrame) -> DataFrame:
    """One row per UTC day of clean log rows: ``day``, the number of ``responses`` with a size, their
    ``sizes`` sketch (NULL without any) and the ``visitors`` sketch."""
    rows = clean.select(utc_date("timestamp").alias("day"), "ip", response_bytes().alias("size"))
    return rows.groupBy("day").agg(
        F.count("size").alias("responses"),
        F.when(F.count("size") > 0, F.kll_sketch_agg_double("size", F.lit(QUANTILE_SIZE))).alias("sizes"),
        F.hll_sketch_agg("ip", COUNT_BITS).alias("visitors"),
    )


def add_days(clean: DataFrame, path: str) -> None:
    """Add the summaries of new clean rows to those stored under ``path``. A day may come in several
    batches, as long as no row comes twice; response counts would count it again."""
    summarize_days(clean).write.mode("append").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def size_quantiles(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first_day, last_day and any other columns) with the number of ``responses`` in each
    and their approximate p50, p95 and p99. Ranges without responses give no row."""
    keys = [F.col(x) for x in ranges.columns]
    # A range becomes one row for each of its days, so it finds them by an equal key.
    wanted = ranges.select(*keys, F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = wanted.join(days.where("responses > 0"), "day").groupBy(*keys).agg(
        F.sum("responses").alias("responses"), F.kll_merge_agg_double("sizes").alias("sizes")
    )
    shares = {name: F.kll_sketch_get_quantile_double("sizes", F.lit(q)) for name, q in QUANTILES.items()}
    return merged.select(*keys, "responses", *[x.alias(name) for name, x in shares.items()])


def weekly_size_quantiles(days: DataFrame) -> DataFrame:
    """Response sizes of the seven days up to each day that has any."""
    last = days.where("responses > 0").select(F.col("day").alias("last_day")).distinct()
    return size_quantiles(days, last.select(F.date_sub("last_day", 6).alias("first_day"), "last_day")).drop("first_day")


def visitors_by_period(days: DataFrame) -> DataFrame:
    """Distinct client addresses of each UTC day, week (from Monday) and month with requests:
    period, period_start and visitors. An address counts once in each, however many days it came."""
    periods = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), x.alias("period_start")) for name, x in periods.items()]))
    merged = days.select(named.alias("_p"), "visitors").groupBy("_p").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("_p.*", F.hll_sketch_estimate("visitors").alias("visitors"))
