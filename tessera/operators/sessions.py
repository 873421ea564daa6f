"""Visits: requests of one client address without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.accesslog import is_error_status

MAX_PAUSE_MINUTES = 30


def _begins(start: str, previous_end: str, max_pause_minutes: float) -> Column:
    """``start`` where it follows a long pause or nothing at all, else NULL."""
    pause = F.unix_micros(start) - F.unix_micros(previous_end)
    return F.when(F.col(previous_end).isNull() | (pause > int(max_pause_minutes * 60_000_000)), F.col(start))


def sessions(clean: DataFrame, max_pause_minutes: float = MAX_PAUSE_MINUTES) -> DataFrame:
    """One row per address and visit of clean log rows, with its length, requests, distinct pages,
    errors, and first and last page (the smaller url of several at one instant).

    Requests are ordered within one address and hour, so a probe that sends a third of all
    requests is many small groups; the few runs of each hour are then chained over the hours.
    """
    in_hour = Window.partitionBy("ip", F.date_trunc("hour", "timestamp")).orderBy("timestamp")
    over_hours = Window.partitionBy("ip").orderBy("_run")

    requests = clean.select(
        "ip", "timestamp", "url", is_error_status().cast("int").alias("_error"),
        F.lag("timestamp").over(in_hour).alias("_previous"),
    ).withColumn("_begins", _begins("timestamp", "_previous", max_pause_minutes))
    latest_begin = F.last("_begins", ignorenulls=True)
    pages = requests.withColumn("_run", latest_begin.over(in_hour)).groupBy("ip", "_run", "url").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.count("*").alias("_requests"), F.sum("_error").alias("_errors"),
    )
    runs = pages.groupBy("ip", "_run").agg(F.max("_last").alias("_end"))
    runs = runs.withColumn("_previous", F.lag("_end").over(over_hours))
    runs = runs.withColumn("_begins", _begins("_run", "_previous", max_pause_minutes))
    visits = runs.select("ip", "_run", latest_begin.over(over_hours).alias("session_start"))

    per_page = pages.join(visits, ["ip", "_run"]).groupBy("ip", "session_start", "url").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_requests").alias("_requests"), F.sum("_errors").alias("_errors")
    )
    return per_page.groupBy("ip", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_requests").alias("requests"),
        F.count("*").alias("pages"),
        F.sum("_errors").alias("errors"),
        F.min(F.struct("_first", "url"))["url"].alias("entry_url"),
        F.min(F.struct(-F.unix_micros("_last"), "url"))["url"].alias("exit_url"),
    )
