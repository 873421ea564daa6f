"""Streams over numbered sensor messages: alarms for silent sensors, and what re-sent ones changed.

Both expect messages in about the order they were sent, as a feed delivers them. Progress and state
live in the checkpoint folder; each micro-batch writes its own output, so a restart neither repeats nor
loses a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tessera.sources.tables import MESSAGE_SCHEMA
from tessera.streaming.common import BATCH, FILES_PER_BATCH, read_batches, read_stream, start, write_batch

SILENCE_HOURS = 6
RESEND_HOURS = 24

ALARM_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("silent_since", TimestampType(), True),
        StructField("alarm_at", TimestampType(), True),
    ]
)
CORRECTION_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("seq", LongType(), True),
        StructField("earlier_sent_at", TimestampType(), True),
        StructField("resent_at", TimestampType(), True),
        StructField("earlier_value", DoubleType(), True),
        StructField("resent_value", DoubleType(), True),
    ]
)


def start_silence_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    hours: int = SILENCE_HOURS,
    delay: str = "0 seconds",
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """One alarm each time a sensor has sent nothing for ``hours``, raised once the stream's time (the
    latest ``sent_at`` of any sensor, less ``delay``) has passed that moment.

    A sensor's messages form a session that ends ``hours`` after the last one. The extra microsecond
    lets a message that comes at that very moment still belong to it. The state holds one row for
    each open session, so for each sensor heard lately.
    """
    messages = read_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_batch).withWatermark("sent_at", delay)
    sessions = messages.groupBy("sensor_id", F.session_window("sent_at", f"{hours} hours 1 microsecond"))
    alarms = sessions.agg(F.max("sent_at").alias("silent_since")).select(
        "sensor_id", "silent_since", (F.col("silent_since") + F.make_dt_interval(hours=F.lit(hours))).alias("alarm_at")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    return start(alarms, checkpoint_dir, publish, available_now=available_now)


def silence_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alarms so far."""
    return read_batches(spark, output_dir, ALARM_SCHEMA).drop(BATCH)


def start_correction_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    hours: int = RESEND_HOURS,
    delay: str = "10 minutes",
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Every two messages with one sensor and number of which one was sent up to ``hours`` after the
    other, with the values of both.

    The messages are read twice and joined within that bound, so a message leaves the state ``hours``
    (and ``delay``, for messages out of order) after it was sent.
    """

    def messages(sent_at: str, value: str) -> DataFrame:
        rows = read_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_batch)
        return rows.select("sensor_id", "seq", F.col("sent_at").alias(sent_at), F.col("value").alias(value)).withWatermark(sent_at, delay)

    earlier, resent = messages("earlier_sent_at", "earlier_value").alias("a"), messages("resent_at", "resent_value").alias("b")
    within = F.expr(
        "a.sensor_id = b.sensor_id AND a.seq = b.seq AND resent_at > earlier_sent_at "
        f"AND resent_at <= earlier_sent_at + INTERVAL {int(hours)} HOURS"
    )
    pairs = earlier.join(resent, within).select(F.col("a.sensor_id"), F.col("a.seq"), *CORRECTION_SCHEMA.names[2:])

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    return start(pairs, checkpoint_dir, publish, available_now=available_now)


def correction_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """All pairs so far."""
    return read_batches(spark, output_dir, CORRECTION_SCHEMA).drop(BATCH)


SILENCE_SQL = f"""
SELECT sensor_id, sent_at AS silent_since, sent_at + INTERVAL {SILENCE_HOURS} HOUR AS alarm_at
FROM (SELECT sensor_id, sent_at, lead(sent_at) OVER (PARTITION BY sensor_id ORDER BY sent_at) AS following FROM sensor_messages)
WHERE (following IS NULL OR following > sent_at + INTERVAL {SILENCE_HOURS} HOUR)
  AND sent_at + INTERVAL {SILENCE_HOURS} HOUR < (SELECT max(sent_at) FROM sensor_messages)
"""

CORRECTIONS_SQL = f"""
SELECT a.sensor_id, a.seq, a.sent_at AS earlier_sent_at, b.sent_at AS resent_at, a.value AS earlier_value, b.value AS resent_value
FROM sensor_messages a JOIN sensor_messages b
  ON a.sensor_id = b.sensor_id AND a.seq = b.seq AND b.sent_at > a.sent_at AND b.sent_at <= a.sent_at + INTERVAL {RESEND_HOURS} HOUR
"""
