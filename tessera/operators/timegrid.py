"""Irregular series on a common hourly grid, by linear interpolation.

The series is first reduced to its first and last reading of each hour. Whatever lies between
two successive readings of different hours is then known from neighbouring rows of that small
table, so a key that holds a large share of all readings is never sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.utc import as_instant

HOUR = 3_600_000_000


def _between(value: Column, a: Column, b: Column) -> Column:
    """``value``, kept from leaving the range of ``a`` and ``b`` by rounding."""
    return F.least(F.greatest(value, F.least(a, b)), F.greatest(a, b))


def hourly_series(df: DataFrame, key: str, time_col: str, value_col: str, max_gap_hours: float = 24) -> DataFrame:
    """One row for each key and full UTC hour that the readings determine.

    Columns: the key, ``hour``, ``value`` and ``gap_seconds``. On a reading, ``value`` is the
    reading and the gap is 0. Between two successive readings at most ``max_gap_hours`` apart,
    ``value`` lies on the straight line between them and the gap is the time between them.
    Longer gaps stay open, and nothing is added before the first or after the last reading.

    Readings of one key at the same time count as one with their mean. Readings without a time
    or a finite value are left out; a NULL key is a key like any other.
    """
    time = F.unix_micros(as_instant(F.col(time_col), df.schema[time_col].dataType.typeName()))
    value = F.col(value_col).cast("double")
    readings = df.select(F.col(key), time.alias("at"), value.alias("v"))
    readings = readings.where(F.col("at").isNotNull() & (F.abs("v") < float("inf")))
    mean = _between(F.avg("v"), F.min("v"), F.max("v"))
    readings = readings.groupBy(key, "at").agg(mean.alias("v"))

    hours = readings.groupBy(key, (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("slot")).agg(
        F.min(F.struct("at", "v")).alias("b"), F.max(F.struct("at", "v")).alias("last")
    )
    hours = hours.withColumn("a", F.lag("last").over(Window.partitionBy(key).orderBy("slot")))
    gap = F.col("b.at") - F.col("a.at")
    slot_before = F.col("a.at") - F.pmod("a.at", F.lit(HOUR))
    joined = gap <= int(max_gap_hours * HOUR)
    first = F.when(joined, slot_before + HOUR).when(F.col("b.at") == F.col("slot"), F.col("slot"))
    grid = hours.where(first.isNotNull()).select(
        key, "a", "b", gap.alias("gap"), F.explode(F.sequence(first, F.col("slot"), F.lit(HOUR))).alias("hour")
    )
    share = (F.col("hour") - F.col("a.at")) / F.col("gap")
    line = _between(F.col("a.v") * (1 - share) + F.col("b.v") * share, F.col("a.v"), F.col("b.v"))
    exact = F.col("hour") == F.col("b.at")
    return grid.select(
        key,
        F.timestamp_micros("hour").alias("hour"),
        F.when(exact, F.col("b.v")).otherwise(line).alias("value"),
        F.when(exact, 0.0).otherwise(F.col("gap") / 1_000_000).alias("gap_seconds"),
    )
