"""Numbered sensor messages: one current reading per number, and where numbers are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Numbers of one sensor that are ordered together. A busy sensor is many such blocks.
BLOCK = 1_000_000


def reconcile(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per sensor and ``seq``, whatever the order in which messages came.

    ``value`` is the number sent last (the larger of two sent at once; NULL when none was sent),
    ``ts`` the earliest reading time, ``transmissions`` all messages, ``corrected`` whether they
    carry different numbers, and ``missing_before`` how many numbers are missing between this one
    and the sensor's next smaller one.
    """
    number = F.when(~F.isnan("value"), F.col("value"))
    readings = messages.groupBy("sensor_id", "seq").agg(
        F.min("ts").alias("ts"),
        F.max(F.when(number.isNotNull(), F.struct("sent_at", "value")))["value"].alias("value"),
        F.count("*").alias("transmissions"),
        F.coalesce(F.min(number) < F.max(number), F.lit(False)).alias("corrected"),
    )
    blocked = readings.withColumn("_block", F.floor(F.col("seq") / F.lit(block)))

    # The number before a block's first one is the largest of the sensor's previous block.
    by_block = Window.partitionBy("sensor_id").orderBy("_block")
    ends = messages.groupBy("sensor_id", F.floor(F.col("seq") / F.lit(block)).alias("_block")).agg(F.max("seq").alias("_end"))
    ends = ends.select("sensor_id", "_block", F.lag("_end").over(by_block).alias("_end_before"))
    inside = F.lag("seq").over(Window.partitionBy("sensor_id", "_block").orderBy("seq"))
    before = F.coalesce("_before", "_end_before")
    return blocked.withColumn("_before", inside).join(ends, ["sensor_id", "_block"]).select(
        "sensor_id", "seq", "ts", "value", "transmissions", "corrected",
        F.coalesce(F.col("seq") - before - 1, F.lit(0)).alias("missing_before"),
    )
