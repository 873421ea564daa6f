"""Runs of events: stretches of time in which events of one key follow each other closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.accesslog import PARSED_COLUMNS, is_error_status

HOUR = 3600
INCIDENT_PAUSE_MINUTES = 10


def hour_number(time: Column | str) -> Column:
    """The instant's full hours since 1970."""
    return F.floor(F.unix_seconds(time) / HOUR)


def runs(events: DataFrame, keys: Sequence[str], time: str, max_pause_minutes: float) -> DataFrame:
    """One row for each key and run: the keys, ``run_start``, ``run_end`` and its number of ``events``.

    A run goes on while each event comes at most ``max_pause_minutes`` after the one before.
    Events are put in order within one key and hour, so a key with a large share of all events is
    many small groups; the few runs of each hour are then chained over the hours.
    """
    keys = list(keys)
    pause = int(max_pause_minutes * 60_000_000)

    def chained(parts: DataFrame, order: Window) -> DataFrame:
        """Give parts (run_start, run_end, events) that follow each other closely one start."""
        before = F.lag("run_end").over(order)
        fresh = before.isNull() | (F.unix_micros("run_start") - F.unix_micros(before) > pause)
        parts = parts.withColumn("_fresh", F.when(fresh, F.col("run_start")))
        return parts.withColumn("run_start", F.last("_fresh", ignorenulls=True).over(order))

    def joined(parts: DataFrame, *by: str) -> DataFrame:
        return parts.groupBy(*keys, *by, "run_start").agg(F.max("run_end").alias("run_end"), F.sum("events").alias("events"))

    instants = events.groupBy(*keys, F.col(time).alias("run_start")).agg(F.count("*").alias("events"))
    instants = instants.select("*", F.col("run_start").alias("run_end"), hour_number("run_start").alias("_hour"))
    in_hour = joined(chained(instants, Window.partitionBy(*keys, "_hour").orderBy("run_start")), "_hour").drop("_hour")
    return joined(chained(in_hour, Window.partitionBy(*keys).orderBy("run_start")))


def requests_in_incidents(clean: DataFrame, max_pause_minutes: float = INCIDENT_PAUSE_MINUTES) -> DataFrame:
    """Clean log rows, failed or not, that fell into an incident of their own url, with its first and
    last error. An incident is a run of at least two errors of one url.

    ``clean`` is read twice. Requests meet incidents by url and hour, so neither a busy url nor a long
    incident ends in one task.
    """
    errors = clean.where(is_error_status()).select("url", "timestamp")
    found = runs(errors, ["url"], "timestamp", max_pause_minutes).where("events >= 2")
    hours = F.explode(F.sequence(hour_number("run_start"), hour_number("run_end"))).alias("_hour")
    found = found.select("url", F.col("run_start").alias("incident_start"), F.col("run_end").alias("incident_end"), hours)
    requests = clean.select(*PARSED_COLUMNS, hour_number("timestamp").alias("_hour"))
    met = requests.join(found, ["url", "_hour"]).where(F.col("timestamp").between(F.col("incident_start"), F.col("incident_end")))
    return met.select(*PARSED_COLUMNS, "incident_start", "incident_end")
