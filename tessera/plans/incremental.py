"""Incremental jobs: keep a stored result current as input arrives in numbered batches.

Both jobs follow the same protocol, so a stop at any point and a restart give the same
stored result as an unbroken run:

1. A batch whose number is already committed is skipped (no batch counts twice).
2. The new version of the stored data is written under a fresh, batch-numbered folder (or,
   for the archive, staged and then swapped in day by day).
3. Only then is a commit marker for the batch written. A crash before the marker means the
   batch is redone from the previous committed version on restart; nothing is skipped.

``LedgerSummaryStore`` keeps aggregates per code and per id, which merge exactly (sums, maxima
and the latest entry), and writes only the rows that a batch touches. Balances stay exact
decimal sums, so batch sizes never change a value.

``merge_log_batch`` rewrites only the archive days a batch touches: it unions the batch's
clean rows with those days' archived rows, removes repeats, stages the result and replaces
exactly those day partitions (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.functions.money import EXACT_MONEY, nan_to_null
from tessera.operators import accesslog as log_ops
from tessera.operators import ledger as ledger_ops
from tessera.plans.ledger import REPORT_AS_OF
from tessera.sources.archive import PARTITION_COLUMN, TEXT_SCHEMA, read_archive_days, write_archive

_COMMIT_SCHEMA = StructType([StructField("batch_id", LongType(), False)])


def _path_missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def last_committed(spark: SparkSession, store_dir: str) -> int | None:
    """The highest committed batch number, or None before the first commit."""
    try:
        row = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{store_dir}/commits").agg(F.max("batch_id")).first()
    except Exception as err:
        if _path_missing(err):
            return None
        raise
    return None if row is None or row[0] is None else int(row[0])


def _commit(spark: SparkSession, store_dir: str, batch_id: int, step: str = "commits") -> None:
    marker = spark.createDataFrame([(int(batch_id),)], _COMMIT_SCHEMA)
    marker.write.mode("overwrite").parquet(f"{store_dir}/{step}/batch={int(batch_id)}")


def _marked(spark: SparkSession, store_dir: str, batch_id: int, step: str = "commits") -> bool:
    """Whether the batch has finished the given step."""
    try:
        marks = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{store_dir}/{step}/batch={int(batch_id)}")
        return not marks.isEmpty()
    except Exception as err:
        if _path_missing(err):
            return False
        raise


def _is_merged(spark: SparkSession, store_dir: str, batch_id: int, done: int | None) -> bool:
    """Whether the batch was merged before; an older number that never was raises an error."""
    if done is None or batch_id > done:
        return False
    if not _marked(spark, store_dir, batch_id):
        raise ValueError(f"batch {batch_id} was never merged, but batch {done} was; give it a higher number")
    return True


def _finished(spark: SparkSession, store_dir: str, step: str = "commits") -> list[int]:
    """Numbers of the batches that have finished the step, in order."""
    try:
        marks = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{store_dir}/{step}")
        return sorted({int(r.batch_id) for r in marks.select("batch_id").collect()})
    except Exception as err:
        if _path_missing(err):
            return []
        raise


class LedgerSummaryStore:
    """A stored per-code ledger summary merged batch by batch under ``store_dir``.

    A batch writes only what it touches: its aggregates per code and per id, and the summary rows
    of its codes and of codes that show one of its ids (whose maximum may have risen). A reader
    takes each code's newest row. After ``parts_kept`` such batches the next one writes the whole
    state and summary, and readers start from there.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, holders: DataFrame, as_of=REPORT_AS_OF, parts_kept: int = 16
    ):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")
        self.holders = holders
        self.as_of = as_of
        self.parts_kept = parts_kept

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.store_dir}/{table}/batch={batch_id}"

    def _current(self) -> list[int]:
        """Committed batches since the last one that holds everything, that one included."""
        done = _finished(self.spark, self.store_dir)
        whole = [b for b in _finished(self.spark, self.store_dir, "whole") if b in done]
        return [b for b in done if not whole or b >= whole[-1]]

    def _read(self, table: str, batches: list[int]) -> DataFrame:
        paths = [self._path(table, b) for b in batches]
        return self.spark.read.option("basePath", f"{self.store_dir}/{table}").parquet(*paths)

    def merge(self, entries: DataFrame, batch_id: int) -> bool:
        """Merge one batch of ledger entries; False when it was already merged."""
        if _is_merged(self.spark, self.store_dir, batch_id, last_committed(self.spark, self.store_dir)):
            return False
        batch_id = int(batch_id)
        clean = entries.withColumn("amount", nan_to_null("amount"))
        ledger_ops.code_entries(clean).write.mode("overwrite").parquet(self._path("batch_codes", batch_id))
        ledger_ops.id_maximum(clean).write.mode("overwrite").parquet(self._path("batch_ids", batch_id))
        new_codes, new_ids = self._read("batch_codes", [batch_id]), self._read("batch_ids", [batch_id])

        current = self._current()
        old_codes = self._read("codes", current) if current else new_codes.limit(0)
        old_ids = self._read("ids", current) if current else new_ids.limit(0)
        # Newer parts hold a code's or id's whole state, so merging them by maximum is enough for
        # ids; codes take the newest part before the batch's own sums are added.
        codes = _newest(old_codes, "customer_code").unionByName(new_codes.drop("batch")).groupBy("customer_code").agg(
            F.max("_entry").alias("_entry"), F.sum("_sum").cast(EXACT_MONEY).alias("_sum")
        )
        ids = old_ids.unionByName(new_ids).groupBy("customer_id").agg(F.max("max_amount").alias("max_amount"))

        shown, all_ids = codes, ids
        if len(current) >= self.parts_kept:
            _commit(self.spark, self.store_dir, batch_id, "whole")
        else:
            touched_code = new_codes.select("customer_code", F.lit(True).alias("_touched_code"))
            touched_id = new_ids.select(F.col("customer_id").alias("_id"), F.lit(True).alias("_touched_id"))
            marked = codes.join(touched_code, "customer_code", "left").join(
                touched_id, F.col("_entry.customer_id") == F.col("_id"), "left"
            )
            shown = marked.where("_touched_code or _touched_id").select(*codes.columns)
            codes = codes.join(new_codes, "customer_code", "left_semi")
            ids = ids.join(new_ids, "customer_id", "left_semi")
        summary = ledger_ops.summarize_codes(shown, all_ids, self.holders, self.as_of)
        for table, rows in (("codes", codes), ("ids", ids), ("summary", summary)):
            rows.write.mode("overwrite").parquet(self._path(table, batch_id))
        _commit(self.spark, self.store_dir, batch_id)
        return True

    def summary(self) -> DataFrame:
        """The stored summary after the last committed batch."""
        current = self._current()
        if not current:
            raise RuntimeError("no batch has been merged yet")
        return _newest(self._read("summary", current), "customer_code").select(*ledger_ops.SUMMARY_COLUMNS)


def _newest(parts: DataFrame, key: str) -> DataFrame:
    """Each key's row from the highest batch that holds it, without the batch number."""
    columns = [c for c in parts.columns if c not in (key, "batch")]
    newest = parts.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("_row"))
    return newest.select(key, "_row.*")


def merge_log_batch(spark: SparkSession, archive_root: str, store_dir: str, lines: DataFrame, batch_id: int) -> bool:
    """Add one batch of raw access-log lines to the day-partitioned archive; False when the
    batch was already merged. Only the days the batch touches are rewritten.

    The new state of those days is staged in full before the archive changes. After a stop in
    between, the next call for the batch repeats the swap from the staged copy and does not
    read the archive, whose days may be half replaced.
    """
    store_dir = store_dir.rstrip("/")
    if _is_merged(spark, store_dir, batch_id, last_committed(spark, store_dir)):
        return False
    staging = f"{store_dir}/staging/batch={int(batch_id)}"
    if not _marked(spark, store_dir, batch_id, "staged"):
        _stage_log_batch(spark, archive_root, staging, lines)
        _commit(spark, store_dir, batch_id, "staged")
    write_archive(spark.read.schema(TEXT_SCHEMA).parquet(staging), archive_root, mode="overwrite", dynamic=True)
    _commit(spark, store_dir, batch_id)
    return True


def _stage_log_batch(spark: SparkSession, archive_root: str, staging: str, lines: DataFrame) -> None:
    """Write the days that the batch touches as they will be with its rows.

    Only the text fields and the day are moved and staged, as the other columns follow from them.
    Repeats within the batch and repeats of archived rows are removed in one aggregation.
    """
    parsed = log_ops.with_archive_date(log_ops.parse_lines(lines)).select(*TEXT_SCHEMA.names).persist()
    try:
        rows = parsed.where(F.col(PARTITION_COLUMN).isNotNull())  # the others have no readable time
        # The few days the batch touches come to the driver as a list of dates (never rows),
        # so only those day folders are listed and read.
        days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
        merged = read_archive_days(spark, archive_root, days, TEXT_SCHEMA).unionByName(rows)
        merged.distinct().write.mode("overwrite").option("compression", "zstd").parquet(staging)
    finally:
        parsed.unpersist()
