"""Declared schemas of the input tables and a reader that applies them.

Each table is one Parquet file (or directory) named ``<table>.parquet`` inside a tables
folder. Reading with a declared schema skips schema inference, fails early on a missing
column and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType, LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER_SCHEMA = _schema(
    ("customer_id", StringType()),
    ("txn_date", DateType()),
    ("customer_code", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("txn_type", StringType()),
)

HOLDER_SCHEMA = _schema(
    ("customer_code", StringType()),
    ("first_name", StringType()),
    ("surname1", StringType()),
    ("surname2", StringType()),
    ("address", StringType()),
    ("birth_date", DateType()),
    ("national_id", StringType()),
)

LINE_SCHEMA = _schema(("value", StringType()))

READING_SCHEMA = _schema(
    ("sensor_id", StringType()),
    ("ts", TimestampType()),
    ("value", DoubleType()),
)

MESSAGE_SCHEMA = _schema(
    ("sensor_id", StringType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("value", DoubleType()),
    ("sent_at", TimestampType()),
)

SENSOR_SCHEMA = _schema(
    ("sensor_id", StringType()),
    ("site_code", StringType()),
    ("kind", StringType()),
    ("unit", StringType()),
    ("installed_on", DateType()),
)

SITE_SCHEMA = _schema(
    ("site_code", StringType()),
    ("site_name", StringType()),
    ("city", StringType()),
    ("region", StringType()),
)

RATE_SCHEMA = _schema(
    ("currency", StringType()),
    ("rate_date", DateType()),
    ("rate_to_eur", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "ledger_entries": LEDGER_SCHEMA,
    "account_holders": HOLDER_SCHEMA,
    "access_log": LINE_SCHEMA,
    "ledger_export": LINE_SCHEMA,
    "sensor_readings": READING_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
    "sensors": SENSOR_SCHEMA,
    "sites": SITE_SCHEMA,
    "currency_rates": RATE_SCHEMA,
}

LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)
HOLDER_COLUMNS = tuple(f.name for f in HOLDER_SCHEMA.fields)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
