"""The day-partitioned Parquet archive of clean access-log rows.

Layout: ``<root>/date=yyyy-MM-dd/part-*.parquet``. ``date`` is the UTC day of the request.
Readers declare the schema, so ``date`` reads back as the same text (not as a date type),
and a date-range filter prunes partitions: only the folders in the range are listed/read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tessera.functions.accesslog import LOG_FIELDS, log_time, query_params

ARCHIVE_SCHEMA = StructType(
    [
        StructField("ip", StringType(), True),
        StructField("timestamp_str", StringType(), True),
        StructField("method", StringType(), True),
        StructField("url", StringType(), True),
        StructField("status_code", StringType(), True),
        StructField("response_size", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("query_params", StringType(), True),
        StructField("date", StringType(), True),
    ]
)
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE_SCHEMA.fields)
PARTITION_COLUMN = "date"
#: What a row cannot be told without: the other columns follow from the text fields.
TEXT_SCHEMA = StructType([f for f in ARCHIVE_SCHEMA.fields if f.name in (*LOG_FIELDS, PARTITION_COLUMN)])


def write_archive(rows: DataFrame, root: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write clean rows partitioned by ``date``.

    ``mode="overwrite"`` replaces the whole target (``dynamic=True`` replaces only the dates
    present in ``rows``); ``mode="append"`` adds files. A rebalance on ``date`` gives each day
    a few evenly sized files, and AQE splits a day holding a large share of the rows across
    several writers instead of one. ``rows`` may leave out ``timestamp`` and ``query_params``,
    which are then read from the text fields after the rebalance, so that less is moved.
    """
    out = rows.select(*[c for c in ARCHIVE_COLUMNS if c in rows.columns]).hint("rebalance", PARTITION_COLUMN)
    for column, value in (("timestamp", log_time("timestamp_str")), ("query_params", query_params("url"))):
        if column not in rows.columns:
            out = out.withColumn(column, value)
    out = out.select(*ARCHIVE_COLUMNS)
    writer = out.write.mode(mode).partitionBy(PARTITION_COLUMN)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root)


def read_archive(spark: SparkSession, root: str, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Archive rows, optionally only those with ``first_date <= date <= last_date``.

    The bounds compare ``yyyy-MM-dd`` text, which orders like the dates, and apply to the
    partition column, so Spark skips every other day's folder.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
    if first_date is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(first_date))
    if last_date is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= F.lit(last_date))
    return df.select(*ARCHIVE_COLUMNS)


def day_glob(root: str, days: list[str]) -> str:
    """A path pattern matching only the given day folders of the archive."""
    return f"{root.rstrip('/')}/{PARTITION_COLUMN}={{{','.join(sorted(days))}}}"


def read_archive_days(spark: SparkSession, root: str, days: list[str], schema: StructType = ARCHIVE_SCHEMA) -> DataFrame:
    """Rows of the given days only, listing only those day folders (not the whole archive,
    whose folder count grows with time). Days with no folder yet contribute nothing."""
    if not days:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(day_glob(root, days))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
