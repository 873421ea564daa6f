"""Reproducible synthetic ledgers.

Every field of row ``i`` is derived from ``xxhash64(i, seed, field name)``, so the same
``n`` and ``seed`` give the same rows whatever the number of partitions or executors
(``rand(seed)`` would not: its stream depends on the partitioning). Rows come from
``spark.range(n)`` and never pass through the Python driver.

Domains follow the bank's export: ids ``0001``-``0500``; dates uniform over 2022-01-01 to
2025-12-31; amounts 100.00-10,000.00 at two decimals; cash withdrawals and card payments
positive, transfers and Bizum payments negative half the time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.sources.storage import materialize
from tessera.sources.tables import LEDGER_COLUMNS

# Currencies and transaction types of the bank's ledger export, in the export's order.
CURRENCIES = ("EUR", "USD", "GBP", "JPY", "MXN")
TXN_TYPES = ("Retirada Efectivo", "Tarjeta", "Transferencia", "Bizum")
# Types whose amount is never negative (cash withdrawal, card payment).
ALWAYS_POSITIVE = ("Retirada Efectivo", "Tarjeta")

FIRST_DATE = dt.date(2022, 1, 1)
LAST_DATE = dt.date(2025, 12, 31)
ID_POOL = 500
CODE_POOL = 500
MIN_CENTS, MAX_CENTS = 10_000, 1_000_000


def draw(seed: int, field: str, modulus: int | Column, row: str = "id") -> Column:
    """A uniform integer in [0, modulus) derived from the row id, the seed and the field."""
    mod = modulus if isinstance(modulus, Column) else F.lit(int(modulus))
    return F.pmod(F.xxhash64(F.col(row), F.lit(int(seed)), F.lit(field)), mod.cast("long"))


def random_date(seed: int, field: str = "txn_date", first: dt.date = FIRST_DATE, last: dt.date = LAST_DATE) -> Column:
    """A uniform date between ``first`` and ``last`` inclusive."""
    span = (last - first).days + 1
    return F.date_add(F.lit(first), draw(seed, field, span).cast("int"))


def _pick(values: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _amount(seed: int, txn_type: Column) -> Column:
    cents = F.lit(MIN_CENTS) + draw(seed, "amount", MAX_CENTS - MIN_CENTS + 1)
    magnitude = (cents / F.lit(100.0)).cast("double")
    negate = (~txn_type.isin(*ALWAYS_POSITIVE)) & (draw(seed, "sign", 2) == 1)
    return F.when(negate, -magnitude).otherwise(magnitude)


def _customer_id(seed: int) -> Column:
    return F.lpad((draw(seed, "customer_id", ID_POOL) + 1).cast("string"), 4, "0")


def _pool_code(seed: int, code_pool: int) -> Column:
    """An account code (8 digits and a capital letter) from a pool of random ones."""
    slot = draw(seed, "code_slot", code_pool)
    # A pool code is a function of (seed, slot) only, so codes repeat across rows.
    digits = F.pmod(F.xxhash64(slot, F.lit(int(seed)), F.lit("code_digits")), F.lit(90_000_000)) + 10_000_000
    letter = F.pmod(F.xxhash64(slot, F.lit(int(seed)), F.lit("code_letter")), F.lit(26)) + 65
    return F.concat(digits.cast("string"), F.char(letter))


def _base(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    return spark.range(0, n, 1, partitions).select(
        "id",
        _customer_id(seed).alias("customer_id"),
        random_date(seed).alias("txn_date"),
        _pick(CURRENCIES, draw(seed, "currency", len(CURRENCIES))).alias("currency"),
        _pick(TXN_TYPES, draw(seed, "txn_type", len(TXN_TYPES))).alias("txn_type"),
    )


def synthetic_ledger(
    spark: SparkSession, n: int, seed: int, code_pool: int = CODE_POOL, partitions: int | None = None
) -> DataFrame:
    """``n`` ledger rows with codes from a pool of ``code_pool`` random codes, drawn independently of
    the id. ``partitions`` only sets parallelism; the rows do not depend on it."""
    return _base(spark, n, seed, partitions).select(
        "customer_id", "txn_date", _pool_code(seed, code_pool).alias("customer_code"),
        _amount(seed, F.col("txn_type")).alias("amount"), "currency", "txn_type",
    )


def synthetic_ledger_like(ledger: DataFrame, seed: int, code_pool: int = CODE_POOL) -> DataFrame:
    """One invented entry for each entry of ``ledger``: with its date, currency and type, so that busy
    days and gaps stay as they are, but with another id, code and amount. Equal entries give equal
    ones; the same seed gives the same rows."""
    rows = ledger.select(F.xxhash64(*LEDGER_COLUMNS).alias("id"), "txn_date", "currency", "txn_type")
    return rows.select(
        _customer_id(seed).alias("customer_id"), "txn_date", _pool_code(seed, code_pool).alias("customer_code"),
        _amount(seed, F.col("txn_type")).alias("amount"), "currency", "txn_type",
    )


def index_distinct(df: DataFrame, column: str, partitions: int | None = None) -> tuple[DataFrame, Column]:
    """Number the distinct non-NULL values of ``column`` 0..C-1 in code-point order.

    Returns the (value, ``_idx``) table and C as a scalar-subquery column. Values are range
    partitioned (by default into as many ranges as the cluster's default parallelism); each
    partition numbers its own values and adds the count of all earlier partitions (a table
    of ``partitions`` rows), so no step holds all values in one task. The numbering is the
    global rank, hence independent of how the range bounds fall.
    """
    partitions = partitions or max(8, df.sparkSession.sparkContext.defaultParallelism)
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    # Stored once, as both branches below must see the same ranges.
    ranged = distinct.repartitionByRange(partitions, column).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "code-ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    indexed = local.join(F.broadcast(offsets), "_part").select(column, (F.col("_offset") + F.col("_local")).alias("_idx"))
    return indexed, sizes.agg(F.sum("_n")).scalar()


def synthetic_ledger_from_codes(
    spark: SparkSession,
    n: int,
    seed: int,
    codes: DataFrame,
    column: str = "customer_code",
    partitions: int | None = None,
) -> DataFrame:
    """``n`` ledger rows whose codes are drawn uniformly from the distinct non-NULL values of
    ``codes[column]``, so joins to that table match. Reproducible for the same n, seed and
    code table, whatever ``partitions`` (parallelism) is."""
    indexed, count = index_distinct(codes, column)
    base = _base(spark, n, seed, partitions).withColumn("_idx", draw(seed, "customer_code", count))
    joined = base.join(indexed.withColumnRenamed(column, "customer_code"), "_idx", "inner")
    return joined.select(
        "customer_id", "txn_date", "customer_code", _amount(seed, F.col("txn_type")).alias("amount"),
        "currency", "txn_type",
    )
