"""Invariants over the sf0.01 tables: row counts kept, totals consistent, results independent
of how the data is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import ledger, weblogs
from tessera.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("query", [ledger.max_amount_per_id, ledger.latest_date_per_pair, ledger.balance_per_code])
def test_per_entry_statistics_keep_every_row(spark, tables_dir, query):
    entries = read_table(spark, tables_dir, "ledger_entries")
    out = query(spark, tables_dir)
    assert out.count() == entries.count()
    assert str(rows(out.select(*entries.columns))) == str(rows(entries))


def test_hourly_counts_add_up(spark, tables_dir):
    clean = weblogs.weblog_clean(spark, tables_dir).count()
    hourly = weblogs.traffic_by_hour(spark, tables_dir).agg(F.sum("count")).first()[0]
    by_day = weblogs.traffic_by_date_hour(spark, tables_dir).agg(F.sum("count")).first()[0]
    shares = weblogs.error_share_by_hour(spark, tables_dir).agg(F.sum("requests")).first()[0]
    assert clean == hourly == by_day == shares


def test_detail_balances_match_the_summary(spark, tables_dir):
    summary = {r.customer_code: r.balance for r in ledger.customer_summary(spark, tables_dir).collect()}
    detail = ledger.transaction_detail(spark, tables_dir).where(F.col("customer_code").isNotNull())
    for r in detail.select("customer_code", "balance").distinct().collect():
        assert (summary[r.customer_code] or 0.0) == r.balance


@pytest.mark.parametrize("query", [ledger.customer_summary, ledger.transaction_detail, weblogs.top_pages_by_date])
def test_results_do_not_depend_on_partitioning(spark, tables_dir, query):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(query(spark, tables_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows(query(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert str(a) == str(b)
