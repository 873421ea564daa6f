"""Running per-code balances over the ledger read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tessera.functions.money import EXACT_MONEY, exact_sum, to_cents
from tessera.sources.tables import LEDGER_SCHEMA
from tessera.streaming.common import current_rows, read_stream, start, write_updates

_UPDATE_SCHEMA = StructType(
    [
        StructField("customer_code", StringType(), True),
        StructField("entries", LongType(), True),
        StructField("_sum", DecimalType(EXACT_MONEY.precision, EXACT_MONEY.scale), True),
    ]
)


def start_balance_stream(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Per non-NULL code: entry count and exact sum, kept in Spark's state store.

    No watermark: the state holds one row per code (bounded by the number of codes, not by
    the number of entries), so no entry is ever dropped as late. Each micro-batch writes
    the codes it changed (``update`` mode) under its batch number.
    """
    entries = read_stream(spark, source_dir, LEDGER_SCHEMA)
    per_code = (
        entries.where(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(F.count(F.lit(1)).alias("entries"), exact_sum("amount").alias("_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, output_dir, batch_id, _UPDATE_SCHEMA, ["customer_code"])

    return start(per_code, checkpoint_dir, publish, output_mode="update", available_now=available_now)


def balance_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current per-code result: ``customer_code``, ``entries``, ``balance`` (cents)."""
    latest = current_rows(spark, output_dir, _UPDATE_SCHEMA, ["customer_code"])
    return latest.select("customer_code", "entries", to_cents(F.col("_sum")).alias("balance"))
