"""Access-log streams: the exactly-once archive, live reports, quarantine and error windows.

The archive stream keeps no de-duplication state of its own: the archive *is* the state.
Each micro-batch cleans its lines, drops rows already archived on the same days by an
earlier batch (an anti-join restricted to the touched day partitions), and writes the rest
under ``date=<day>/batch=<id>``. Repeats are therefore removed however far apart they
arrive, no row is dropped as late, and replaying a batch rewrites exactly its own folders.

Reports that must count each distinct row once (traffic by hour, top pages) are fed from the
rows each batch newly archived: every batch writes its partial counts, and the result is
their sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from tessera.functions.accesslog import LOG_FIELDS, PARSED_COLUMNS, is_error_status
from tessera.functions.utc import utc_hour
from tessera.operators import accesslog as log_ops
from tessera.sources.archive import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, PARTITION_COLUMN, read_archive_days
from tessera.sources.tables import LINE_SCHEMA
from tessera.streaming.common import BATCH, read_batches, read_stream, start, with_batch, write_batch

Report = Callable[[DataFrame], DataFrame]

HOUR_COUNTS_SCHEMA = StructType([StructField("hour", IntegerType(), True), StructField("count", LongType(), True)])
URL_COUNTS_SCHEMA = StructType([StructField("url", StringType(), True), StructField("count", LongType(), True)])
REJECT_SCHEMA = StructType([StructField("value", StringType(), True), StructField("reason", StringType(), True)])


def hour_counts(new_rows: DataFrame) -> DataFrame:
    return new_rows.groupBy(utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def url_counts(new_rows: DataFrame) -> DataFrame:
    return new_rows.groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def _archived(spark: SparkSession, archive_root: str) -> DataFrame:
    return read_batches(spark, archive_root, ARCHIVE_SCHEMA)


def not_archived(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Clean rows that are not among the earlier archived ones.

    They are matched by their text fields, from which the time follows. Cleaning has already
    shuffled the rows by these fields, so only the earlier rows have to move.
    """
    return rows.join(earlier.select(*LOG_FIELDS), list(LOG_FIELDS), "left_anti").select(*ARCHIVE_COLUMNS)


def archive_batch(
    lines: DataFrame, batch_id: int, archive_root: str, reports_root: str | None = None, reports: dict[str, Report] | None = None
) -> None:
    """Archive one micro-batch of raw lines exactly once (see the module docstring).

    Only the day folders the batch touches are listed and read, and only rows of its hours are
    compared, as a repeat has the same time. For that, the few distinct days and hours of a
    batch (never rows) come to the driver.
    The batch's clean rows are kept in memory for the duration of the batch, as they feed
    the anti-join, the archive write and the reports.
    """
    spark = lines.sparkSession
    rows = log_ops.with_archive_date(log_ops.clean_lines(lines)).persist()
    try:
        hour = F.floor(F.unix_seconds("timestamp") / 3600)  # since 1970, so each belongs to one day
        touched = rows.select(PARTITION_COLUMN, hour.alias("hour")).distinct().collect()
        days, hours = {r.date for r in touched}, {r.hour for r in touched}
        earlier = read_archive_days(spark, archive_root, list(days), with_batch(ARCHIVE_SCHEMA))
        seen = earlier.where((F.col(BATCH) < batch_id) & hour.isin(hours))
        new_rows = not_archived(rows, seen).persist()
        try:
            # The archive comes last: writing to it makes Spark drop kept rows that were read from it.
            for name, report in (reports or {}).items():
                write_batch(report(new_rows), f"{reports_root.rstrip('/')}/{name}", batch_id)
            (
                new_rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION_COLUMN, BATCH)
                .parquet(archive_root)
            )
        finally:
            new_rows.unpersist()
    finally:
        rows.unpersist()


def start_archive_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    archive_root: str,
    reports_root: str | None = None,
    reports: dict[str, Report] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw lines into the day-partitioned archive, optionally feeding reports."""
    lines = read_stream(spark, source_dir, LINE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, batch_id, archive_root, reports_root, reports)

    return start(lines, checkpoint_dir, publish, available_now=available_now)


def archive_result(spark: SparkSession, archive_root: str) -> DataFrame:
    """The archived rows (all batches), without the batch number."""
    return _archived(spark, archive_root).select(*ARCHIVE_COLUMNS)


def traffic_by_hour_result(spark: SparkSession, reports_root: str) -> DataFrame:
    """Clean requests per UTC hour so far: the sum of every batch's new-row counts."""
    parts = read_batches(spark, f"{reports_root.rstrip('/')}/hour_counts", HOUR_COUNTS_SCHEMA)
    return parts.groupBy("hour").agg(F.sum("count").cast("long").alias("count")).orderBy("hour")


def top_pages_result(spark: SparkSession, reports_root: str, k: int = 10) -> DataFrame:
    """The k most requested URLs so far, ties by URL ascending."""
    parts = read_batches(spark, f"{reports_root.rstrip('/')}/url_counts", URL_COUNTS_SCHEMA)
    totals = parts.groupBy("url").agg(F.sum("count").cast("long").alias("count"))
    return totals.orderBy(F.col("count").desc(), F.col("url").asc()).limit(k)


def start_rejects_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, quarantine_root: str, available_now: bool = True
) -> StreamingQuery:
    """Append the lines that cleaning drops, with their reason, to a quarantine table.

    Stateless: each micro-batch writes its own rejects under its batch number.
    """
    lines = read_stream(spark, source_dir, LINE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(log_ops.rejects(batch), quarantine_root, batch_id)

    return start(lines, checkpoint_dir, publish, available_now=available_now)


def rejects_result(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return read_batches(spark, quarantine_root, REJECT_SCHEMA).select("value", "reason")


def start_error_window_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    window: str = "5 minutes",
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Error responses per time window, emitted once each window closes.

    A window closes when the watermark (latest request time minus ``lateness``) passes its
    end; requests later than that are not counted. Repeats that arrive within the lateness
    are removed first. The built-in Parquet file sink commits each batch exactly once.
    """
    lines = read_stream(spark, source_dir, LINE_SCHEMA)
    errors = (
        log_ops.parse_lines(lines)
        .where(F.col("timestamp").isNotNull() & is_error_status())
        .withWatermark("timestamp", lateness)
        .dropDuplicatesWithinWatermark(list(PARSED_COLUMNS))
    )
    counts = errors.groupBy(F.window("timestamp", window).alias("_w")).agg(F.count(F.lit(1)).alias("errors"))
    out = counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "errors")
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def error_windows_result(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = StructType(
        [
            StructField("window_start", ARCHIVE_SCHEMA["timestamp"].dataType, True),
            StructField("window_end", ARCHIVE_SCHEMA["timestamp"].dataType, True),
            StructField("errors", LongType(), True),
        ]
    )
    return spark.read.schema(schema).parquet(output_dir)
