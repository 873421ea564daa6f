"""Physical plans: everything stays in the JVM, scans read only what they need."""

from __future__ import annotations

import pytest

from tessera.plans import ledger, sensors, weblogs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_QUERIES = [
    ledger.customer_summary,
    ledger.transaction_detail,
    ledger.balance_in_eur,
    ledger.enrich_ledger,
    ledger.ledger_amount_outliers,
    weblogs.weblog_clean,
    weblogs.top_pages_by_date,
    weblogs.request_spikes,
    weblogs.top_pages_approx,
    sensors.sensor_outliers_by_site,
    sensors.enrich_sensor_chain,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, tables_dir, query):
    text = plan_text(query(spark, tables_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, tables_dir):
    text = plan_text(ledger.ledger_daily_flows(spark, tables_dir))
    assert "ReadSchema: struct<txn_date:date,amount:double,currency:string>" in text


def test_filters_reach_the_scan(spark, tables_dir):
    text = plan_text(ledger.unmatched_ledger_codes(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(customer_code)]" in text


def test_summary_reads_the_tables_directly(spark, tables_dir):
    # One aggregation per code and one per id, both straight from the ledger.
    text = plan_text(ledger.customer_summary(spark, tables_dir))
    scans = [line for line in text.splitlines() if "ledger_entries.parquet" in line]
    assert len(scans) == 2 and any("struct<customer_id:string,amount:double>" in line for line in scans)


def test_top_k_does_not_sort_globally(spark, tables_dir):
    text = plan_text(weblogs.top_pages(spark, tables_dir))
    assert "TakeOrderedAndProject" in text
    per_day = plan_text(weblogs.top_pages_by_date(spark, tables_dir))
    assert "WindowGroupLimit" in per_day
