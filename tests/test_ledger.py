"""Ledger analyses against reference SQL over the sf0.01 tables, plus hand-built cases."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, run_sql
from tessera.plans import ledger as plans

CASES = [
    ("customer_summary", plans.customer_summary, plans.CUSTOMER_SUMMARY_SQL),
    ("customer_profile", plans.customer_profile, plans.CUSTOMER_PROFILE_SQL),
    ("transaction_detail", plans.transaction_detail, plans.TRANSACTION_DETAIL_SQL),
    ("max_amount_per_id", plans.max_amount_per_id, plans.MAX_AMOUNT_PER_ID_SQL),
    ("latest_date_per_pair", plans.latest_date_per_pair, plans.LATEST_DATE_PER_PAIR_SQL),
    ("balance_per_code", plans.balance_per_code, plans.BALANCE_PER_CODE_SQL),
    ("holder_age_flags", plans.holder_age_flags, plans.HOLDER_AGE_FLAGS_SQL),
    ("holder_dedup", plans.holder_dedup, plans.HOLDER_DEDUP_SQL),
    ("unmatched_ledger_codes", plans.unmatched_ledger_codes, plans.UNMATCHED_LEDGER_CODES_SQL),
    ("balance_in_eur", plans.balance_in_eur, plans.BALANCE_IN_EUR_SQL),
    ("enrich_ledger", plans.enrich_ledger, plans.ENRICH_LEDGER_SQL),
    ("ledger_daily_flows", plans.ledger_daily_flows, plans.LEDGER_DAILY_FLOWS_SQL),
    ("ledger_amount_outliers", plans.ledger_amount_outliers, plans.LEDGER_AMOUNT_OUTLIERS_SQL),
    ("rolling_flows_per_code", plans.rolling_flows_per_code, plans.ROLLING_FLOWS_PER_CODE_SQL),
    ("ledger_duplicate_entries", plans.ledger_duplicate_entries, plans.LEDGER_DUPLICATE_ENTRIES_SQL),
    ("holder_code_conflicts", plans.holder_code_conflicts, plans.HOLDER_CODE_CONFLICTS_SQL),
    ("monthly_statements", plans.monthly_statements, plans.MONTHLY_STATEMENTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, any_tables_dir, name, query, sql):
    result = query(spark, any_tables_dir)
    expected = run_sql(any_tables_dir, sql)
    assert_same_rows(result, expected[result.columns] if set(result.columns) <= set(expected.columns) else expected)
