"""Monthly account statements in euros at the latest known reference rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.joins import small_lookup_join
from tessera.operators.ledger import normalized_currency

# Amounts and rates as exact decimals: their product keeps every digit of both. A double has at most 17
# digits, so large amounts have fewer decimals; each takes the first type that holds it.
EXACT_AMOUNTS = ("decimal(26,18)", "decimal(26,9)", "decimal(26,0)")
EXACT_RATE = "decimal(11,6)"
EUROS = "decimal(38,2)"


def in_euros(amount: Column, rate: Column) -> Column:
    """The product of an amount and an exact rate, rounded half up to cents."""
    return F.coalesce(*[F.round(amount.try_cast(x) * rate, 2).cast(EUROS) for x in EXACT_AMOUNTS])


def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and day, from the currency's first rate to the last day of the whole
    table: the latest rate known by that day."""
    known = rates.dropna()
    last_day = known.agg(F.max("rate_date")).scalar()
    known = known.groupBy("currency", "rate_date").agg(F.max("rate_to_eur").alias("rate_to_eur"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    valid = known.withColumn("_until", F.coalesce(F.date_sub(following, 1), last_day))
    return valid.select(
        F.col("currency").alias("_currency"),
        F.explode(F.sequence("rate_date", "_until")).alias("_day"),
        F.col("rate_to_eur").cast(EXACT_RATE).alias("_rate"),
    )


def monthly_statements(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per account code and calendar month with entries: opening balance, credits, debits
    and closing balance in euros, the number of entries, and how many could not be converted.

    Each entry is converted exactly and rounded half up to cents, then summed exactly. An entry
    without a finite amount (under 1e26), or before its currency's first rate, is not converted. Months are
    summed before balances run over them, so a busy account is a few rows by then.
    """
    dated = ledger.where("customer_code is not null and txn_date is not null")
    finite = ~F.isnan("amount") & (F.abs("amount") != float("inf"))
    entries = dated.select(
        "customer_code",
        "txn_date",
        # Days after the last rate take that day's rates.
        F.least("txn_date", rates.dropna().agg(F.max("rate_date")).scalar()).alias("_day"),
        normalized_currency().alias("_currency"),
        F.when(finite, F.col("amount")).alias("_amount"),
    )
    priced = small_lookup_join(entries, daily_rates(rates), ["_currency", "_day"])
    euros = priced.withColumn("_euros", in_euros(F.col("_amount"), F.col("_rate")))
    months = euros.groupBy("customer_code", F.trunc("txn_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.greatest("_euros", F.lit(0).cast(EUROS))), F.lit(0)).alias("credits"),
        F.coalesce(F.sum(F.least("_euros", F.lit(0).cast(EUROS))), F.lit(0)).alias("debits"),
        F.count("*").alias("entries"),
        F.count_if(F.col("_euros").isNull()).alias("unconverted"),
    )
    so_far = Window.partitionBy("customer_code").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("credits") + F.col("debits")
    closed = months.withColumn("_closing", F.sum(change).over(so_far))
    return closed.select(
        "customer_code",
        "month",
        (F.col("_closing") - change).cast("double").alias("opening_balance"),
        F.col("credits").cast("double").alias("credits"),
        F.col("debits").cast("double").alias("debits"),
        F.col("_closing").cast("double").alias("closing_balance"),
        "entries",
        "unconverted",
    )
