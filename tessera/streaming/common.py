"""Shared pieces of the streams: sources, idempotent per-batch outputs, result readers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"
FILES_PER_BATCH = 1000
COMPACTED_EVERY = 50
_MARK = StructType([StructField("compacted", LongType(), True)])


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream over the Parquet files of a folder, oldest first, at most ``files_per_batch`` per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All per-batch outputs under ``root`` with their ``batch`` number (empty if none yet)."""
    full = with_batch(schema)
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:  # a stream that has not written anything yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values from the highest batch (update-mode outputs carry full totals)."""
    keys, values = list(keys), list(values)
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _last_compacted(spark: SparkSession, root: str) -> int:
    marks = read_batches(spark, f"{root}/_compacted/marks", _MARK)
    return marks.agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


def current_rows(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key under ``root``: the last compacted table and later batches."""
    root, done = root.rstrip("/"), _last_compacted(spark, root.rstrip("/"))
    updates = read_batches(spark, root, schema).where(F.col(BATCH) > done)
    if done >= 0:
        compacted = read_batches(spark, f"{root}/_compacted/rows", schema)
        updates = updates.unionByName(compacted.where(F.col(BATCH) == done))
    values = [x for x in schema.names if x not in keys]
    return latest_per_key(updates, keys, values).select(*schema.names)


def write_updates(df: DataFrame, root: str, batch_id: int, schema: StructType, keys: Sequence[str]) -> None:
    """Write the rows a micro-batch changed; every ``COMPACTED_EVERY`` batches, all current rows.

    A compacted table counts once its mark is written, so a stop in between costs nothing and a
    repeated batch leaves it alone. Nothing is deleted: older batches may be removed by hand.
    """
    root = root.rstrip("/")
    write_batch(df.select(*schema.names), root, batch_id)
    spark = df.sparkSession
    if (batch_id + 1) % COMPACTED_EVERY == 0 and _last_compacted(spark, root) < batch_id:
        write_batch(current_rows(spark, root, schema, keys), f"{root}/_compacted/rows", batch_id)
        write_batch(spark.createDataFrame([(batch_id,)], _MARK), f"{root}/_compacted/marks", batch_id)


def start(
    stream: DataFrame,
    checkpoint_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. By default it processes what is available and stops
    (``availableNow``); pass ``processing_time`` to keep it running."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(on_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
