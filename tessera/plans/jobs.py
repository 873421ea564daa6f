"""File-to-file jobs: the ledger job, the log archive job and the sensor outlier job.

Jobs write with ``overwrite``, so rerunning after a failure leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.accesslog import is_error_status
from tessera.functions.utc import utc_hour
from tessera.operators import accesslog as log_ops
from tessera.operators import ledger as ledger_ops
from tessera.operators.ledger_files import parse_entry_lines
from tessera.operators.profile import profile_columns
from tessera.operators.sensor_feed import reconcile
from tessera.operators.tokens import with_tokens
from tessera.operators.topk import counts, top_k
from tessera.plans.ledger import REPORT_AS_OF
from tessera.plans.sensors import sensor_hourly_outliers
from tessera.sources import files
from tessera.sources.archive import read_archive, write_archive
from tessera.sources.storage import fresh_folder, materialize
from tessera.sources.synthetic import synthetic_ledger_from_codes, synthetic_ledger_like
from tessera.sources.tables import HOLDER_SCHEMA, LEDGER_SCHEMA, READING_SCHEMA, SCHEMAS, read_table, table_path


def _outputs(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_folder(spark, purpose)


def run_ledger_job(
    spark: SparkSession,
    ledger: DataFrame,
    holders: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
    as_of=REPORT_AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Write ``<out_dir>/summary`` and ``<out_dir>/detail`` (each one file by default) and
    return the written summary rows, read back."""
    summary = ledger_ops.customer_summary(ledger, holders, as_of)
    detail = ledger_ops.transaction_detail(ledger, holders, as_of)
    if fmt == "parquet":
        files.write_parquet(summary, f"{out_dir}/summary", single_file=single_file)
        files.write_parquet(detail, f"{out_dir}/detail", single_file=single_file)
        return files.read_parquet(spark, f"{out_dir}/summary", schema=summary.schema)
    if fmt == "csv":
        files.write_csv(summary, f"{out_dir}/summary", single_file=single_file)
        files.write_csv(detail, f"{out_dir}/detail", single_file=single_file)
        return files.read_csv(spark, f"{out_dir}/summary", schema=summary.schema)
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def ledger_parquet_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger job on Parquet: declared schemas in, one summary and one detail file out."""
    ledger = files.read_parquet(spark, table_path(tables_dir, "ledger_entries"), schema=LEDGER_SCHEMA)
    holders = files.read_parquet(spark, table_path(tables_dir, "account_holders"), schema=HOLDER_SCHEMA)
    return run_ledger_job(spark, ledger, holders, _outputs(spark, out_dir, "ledger-parquet"), "parquet")


def ledger_csv_job(spark: SparkSession, ledger_csv: str, holders_csv: str, out_dir: str) -> DataFrame:
    """The ledger job on CSV with headers: declared schemas in ('' and NULL kept apart), one
    summary and one detail CSV file out."""
    ledger = files.read_csv(spark, ledger_csv, schema=LEDGER_SCHEMA)
    holders = files.read_csv(spark, holders_csv, schema=HOLDER_SCHEMA)
    return run_ledger_job(spark, ledger, holders, out_dir, "csv")


def ledger_import(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Read delimited export files and write ``<out_dir>/entries`` as Parquet and the lines that do
    not read as text under ``<out_dir>/rejected``, replacing earlier output. Returns both, read
    back: entries with a NULL ``rejected_line``, and rejected lines with NULL entry columns."""
    parsed = parse_entry_lines(files.read_lines(spark, text_path))
    entries = parsed.where("rejected_line is null").drop("rejected_line")
    files.write_parquet(entries, f"{out_dir}/entries")
    parsed.where("rejected_line is not null").select("rejected_line").write.mode("overwrite").text(f"{out_dir}/rejected")
    rejected = files.read_lines(spark, f"{out_dir}/rejected").withColumnRenamed("value", "rejected_line")
    written = files.read_parquet(spark, f"{out_dir}/entries", schema=LEDGER_SCHEMA)
    return written.unionByName(rejected, allowMissingColumns=True)


def weblog_report(spark: SparkSession, text_path: str, out_dir: str, pages: int = 50, errors: int = 5) -> DataFrame:
    """Read access-log text files and write three reports as Parquet under ``out_dir``, replacing
    earlier ones: the ``pages`` most requested urls, the ``errors`` most frequent error statuses
    and the requests of each hour of the day. Returns all three as (report, item, count)."""
    # The clean rows are stored once, as all three reports count them.
    clean = materialize(log_ops.clean_lines(files.read_lines(spark, text_path)), "clean-log")
    hours = clean.select(utc_hour("timestamp").alias("hour"))
    reports = {
        "top_pages": top_k(clean, ["url"], pages),
        "top_errors": top_k(clean.where(is_error_status()), ["status_code"], errors),
        "traffic_by_hour": counts(hours, ["hour"]),
    }
    written = []
    for name, report in reports.items():
        files.write_parquet(report, f"{out_dir}/{name}")
        item = F.col(report.columns[0]).cast("string").alias("item")
        written.append(files.read_parquet(spark, f"{out_dir}/{name}").select(F.lit(name).alias("report"), item, "count"))
    return written[0].unionAll(written[1]).unionAll(written[2])


def sensor_feed_reconcile_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One current reading per numbered sensor message, written as Parquet (replacing earlier
    output). Returns the written rows, read back."""
    path = _outputs(spark, out_path, "sensor-feed")
    result = reconcile(read_table(spark, tables_dir, "sensor_messages"))
    files.write_parquet(result, path)
    return files.read_parquet(spark, path, schema=result.schema)


def ledger_release(spark: SparkSession, tables_dir: str, key: bytes, out_dir: str | None = None) -> DataFrame:
    """Release the ledger and the holder master to outside analysts, replacing earlier output.

    ``<out_dir>/entries`` holds every ledger entry with tokens for its customer and account, and
    ``<out_dir>/holders`` the account token and birth year of every holder row. Both join as the
    tables do. Nothing in them names a person to anyone without ``key``. Returns the entries.
    """
    out = _outputs(spark, out_dir, "ledger-release")
    names = {"customer_id": ("customer_token", "customer"), "customer_code": ("account_token", "account")}
    entries = with_tokens(read_table(spark, tables_dir, "ledger_entries"), key, names)
    entries = entries.select("customer_token", "account_token", "txn_date", "amount", "currency", "txn_type")
    holders = read_table(spark, tables_dir, "account_holders")
    holders = holders.select("customer_code", F.year("birth_date").alias("birth_year"))
    files.write_parquet(entries, f"{out}/entries")
    files.write_parquet(with_tokens(holders, key, names), f"{out}/holders")
    return files.read_parquet(spark, f"{out}/entries", schema=entries.schema)


def input_profile_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Profile every column of the raw tables before the jobs run: missing values, distinct values
    and the weight of the most frequent one. Written as Parquet, replacing earlier output."""
    path = _outputs(spark, out_path, "input-profile")
    result = profile_columns({name: read_table(spark, tables_dir, name) for name in SCHEMAS})
    files.write_parquet(result.coalesce(1), path)  # one row for each column
    return files.read_parquet(spark, path, schema=result.schema)


def weblog_archive(spark: SparkSession, lines: DataFrame, archive_root: str) -> DataFrame:
    """Parse, validate, de-duplicate and add query strings, then write the day-partitioned
    archive, replacing the whole target. Returns the archived rows, read back."""
    rows = log_ops.with_archive_date(log_ops.clean_lines(lines))
    write_archive(rows, archive_root, mode="overwrite")
    return read_archive(spark, archive_root)


def weblog_archive_job(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """The log job over ``access_log``: raw lines in, Parquet archive partitioned by day out."""
    lines = read_table(spark, tables_dir, "access_log")
    return weblog_archive(spark, lines, _outputs(spark, archive_root, "weblog-archive"))


def sensor_outlier_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Hourly statistics, 12-hour baselines and outlier flags per sensor, written as Parquet
    (replacing earlier output). Returns the written rows, read back."""
    readings = files.read_parquet(spark, table_path(tables_dir, "sensor_readings"), schema=READING_SCHEMA)
    path = _outputs(spark, out_path, "sensor-outliers")
    result = sensor_hourly_outliers(readings)
    files.write_parquet(result, path)
    return files.read_parquet(spark, path, schema=result.schema)


# Rows generated per holder row when no size is given: the export's ratio of entries to holders.
ENTRIES_PER_HOLDER = 37


def synthetic_ledger_from_holders(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42, out_path: str | None = None
) -> DataFrame:
    """Generate a reproducible ledger whose codes come from the holder master, write it as
    Parquet and return it read back. Without ``n``, the ledger is sized to the holder table."""
    holders = read_table(spark, tables_dir, "account_holders")
    if n is None:
        n = ENTRIES_PER_HOLDER * holders.count()
    path = _outputs(spark, out_path, "synthetic-ledger")
    rows = synthetic_ledger_from_codes(spark, n, seed, holders.select("customer_code"))
    files.write_parquet(rows, path)
    return files.read_parquet(spark, path, schema=LEDGER_SCHEMA)


def synthetic_ledger_job(
    spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Invent a ledger that is as busy on each day, in each currency and type as ``ledger_entries``, but
    names no customer or account of it, for load tests. Writes it as CSV with a header (one file
    if asked) and as Parquet, replacing earlier output, and returns the Parquet rows."""
    out = _outputs(spark, out_dir, "synthetic-ledger-job")
    rows = synthetic_ledger_like(read_table(spark, tables_dir, "ledger_entries"), seed)
    files.write_csv(rows, f"{out}/csv", single_file=single_file)
    files.write_parquet(rows, f"{out}/parquet")
    return files.read_parquet(spark, f"{out}/parquet", schema=LEDGER_SCHEMA)


SENSOR_FEED_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS number FROM sensor_messages),
r AS (SELECT sensor_id, seq, min(ts) AS ts, count(*) AS transmissions, count(DISTINCT number) > 1 AS corrected,
             first(number ORDER BY sent_at DESC, number DESC) FILTER (number IS NOT NULL) AS value
      FROM t GROUP BY sensor_id, seq)
SELECT sensor_id, seq, ts, value, transmissions, corrected,
       coalesce(seq - lag(seq) OVER (PARTITION BY sensor_id ORDER BY seq) - 1, 0) AS missing_before
FROM r
"""

INPUT_PROFILE_SQL = """
WITH counts AS (
  {counts}
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
       coalesce(max(n) FILTER (v IS NOT NULL), 0)::BIGINT AS top_count
FROM counts GROUP BY table_name, column_name
""".format(
    counts="\n  UNION ALL ".join(
        f"SELECT '{name}' AS table_name, column_name, v, count(*) AS n FROM (SELECT COLUMNS(*)::VARCHAR FROM {name}) "
        "UNPIVOT INCLUDE NULLS (v FOR column_name IN (*)) GROUP BY ALL"
        for name in SCHEMAS
    )
)
