"""As-of join of readings within a site: what another sensor had last reported by then.

Which reading is the latest one of *another* sensor depends on who asks. Two moments are enough to
answer everybody: the latest one with any reading, and, if only one sensor reported then, the
latest one before with a reading of some other sensor. Both are carried along within one site
and hour, and from hour to hour as one short row each, so a busy site is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.joins import small_lookup_join
from tessera.operators.runs import hour_number


def _sole(moment: Column) -> Column:
    """The only sensor that reported at a moment, or NULL if there were more."""
    return F.when(F.size(moment["sensors"]) == 1, moment["sensors"][0]["sensor_id"])


def _other_than(moment: Column, sensor: str) -> Column:
    """The reading of the first sensor at a moment that is not ``sensor``, or NULL."""
    others = F.filter(moment["sensors"], lambda x: x["sensor_id"] != F.col(sensor))
    return F.when(F.size(others) > 0, F.struct(moment["ts"].alias("ts"), F.get(others, F.lit(0)).alias("by")))


def _with_latest(moments: DataFrame, keys: list[str], order: str, moment: str) -> DataFrame:
    """Add ``latest``, the last non-NULL ``moment`` so far, and ``other``, the last one before it that
    was not of latest's only sensor alone (NULL if latest has several sensors or there is none)."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    seen = moments.withColumn("latest", F.last(moment, ignorenulls=True).over(so_far))
    seen = seen.withColumn("_before", F.last(moment, ignorenulls=True).over(earlier))
    # Where another sensor takes over, the moment before is the one to remember.
    changes = F.col(moment).isNotNull() & (F.col("_before").isNotNull()) & ~_sole(F.col(moment)).eqNullSafe(_sole(F.col("_before")))
    seen = seen.withColumn("other", F.last(F.when(changes, F.col("_before")), ignorenulls=True).over(so_far))
    return seen.drop("_before")


def latest_from_others(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading (sensor_id, ts, value) with the latest reading at or before its time from another
    sensor of the same site: other_sensor_id, other_ts and other_value.

    Only finite values count as matches. Of several at one time, the smallest sensor_id and then the
    largest value win. All three are NULL without a match or a known site.
    """
    columns = ["sensor_id", "ts", "value"]
    placed = small_lookup_join(readings.select(*columns), sensors.select("sensor_id", "site_code"), ["sensor_id"])
    placed = placed.withColumn("_hour", hour_number("ts"))
    found = placed.where("site_code is not null and ts is not null")

    finite = F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value"))
    per_sensor = found.groupBy("site_code", "_hour", "ts", "sensor_id").agg(F.max(finite).alias("value"))
    reported = F.when(F.col("value").isNotNull(), F.struct("sensor_id", "value"))
    # A moment holds at most one entry for each sensor of the site; the first two answer everybody.
    moments = per_sensor.groupBy("site_code", "_hour", "ts").agg(F.slice(F.sort_array(F.collect_list(reported)), 1, 2).alias("sensors"))
    moments = moments.withColumn("moment", F.when(F.size("sensors") > 0, F.struct("ts", "sensors"))).drop("sensors")
    inside = _with_latest(moments, ["site_code", "_hour"], "ts", "moment")

    # What each hour leaves behind: at most two moments, which stand for the whole hour.
    last = inside.groupBy("site_code", "_hour").agg(F.max_by(F.struct("latest", "other"), "ts").alias("last"))
    left = last.select("site_code", "_hour", F.posexplode(F.array("last.other", "last.latest")).alias("place", "moment"))
    left = left.withColumn("_order", F.col("_hour") * 2 + F.col("place"))
    chained = _with_latest(left, ["site_code"], "_order", "moment").where("place = 1")
    carried = F.lag(F.struct("latest", "other")).over(Window.partitionBy("site_code").orderBy("_hour"))
    brought = chained.select("site_code", "_hour", carried.alias("brought"))

    answers = inside.join(brought, ["site_code", "_hour"]).select("site_code", "ts", "latest", "other", "brought")
    asked = found.join(answers, ["site_code", "ts"])
    sources = [F.col(x) for x in ("latest", "other", "brought.latest", "brought.other")]
    match = asked.select(*columns, F.coalesce(*[_other_than(x, "sensor_id") for x in sources]).alias("match"))
    matched = match.select(
        *columns, F.col("match.by.sensor_id").alias("other_sensor_id"), F.col("match.ts").alias("other_ts"),
        F.col("match.by.value").alias("other_value"),
    )
    alone = placed.where("site_code is null or ts is null").select(*columns)
    return matched.unionByName(alone, allowMissingColumns=True)
