"""Ledger totals with every subtotal by currency, transaction type and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import exact_sum, to_cents
from tessera.operators.ledger import normalized_currency

GROUPS = ("currency", "txn_type", "month")


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Number and exact total of entries for each choice of currency, txn_type and month, from all
    three to none: grouped_by (the chosen names), the three columns, entries and total.

    Columns that are not chosen are NULL. So are those of entries without a value, which form groups
    of their own; ``grouped_by`` tells them apart. Amounts that are not finite do not count.
    Subtotals are added up from the finest groups, so entries are read and shuffled once.
    """
    amount = F.when(F.abs("amount") != float("inf"), F.col("amount"))
    entries = ledger.select(
        normalized_currency().alias("currency"), "txn_type", F.trunc("txn_date", "month").alias("month"), amount.alias("amount")
    )
    finest = entries.groupBy(*GROUPS).agg(F.count("*").alias("entries"), exact_sum("amount").alias("total"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(x) == 0, F.lit(x)) for x in GROUPS])
    totals = finest.cube(*GROUPS).agg(
        chosen.alias("grouped_by"), F.sum("entries").alias("entries"), F.sum("total").alias("total")
    )
    return totals.select("grouped_by", *GROUPS, "entries", to_cents(F.col("total")).alias("total"))
