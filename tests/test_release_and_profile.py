"""Releasing tables without names, and profiling columns, against plain Python and reference SQL."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest

from tessera.operators.profile import profile_columns
from tessera.operators.tokens import with_tokens
from tessera.plans import jobs
from tessera.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql

KEYS = [b"made up for this test", b"m" * 64, b"another made-up key, longer than one block of the hash function" * 2]


@pytest.mark.parametrize("key", KEYS)
def test_tokens_are_keyed_hashes(spark, key):
    values = ["K1", "k1", "K1 ", "", None, "ñ", "K1"]
    rows = spark.createDataFrame([(x, x, i) for i, x in enumerate(values)], "a string, b string, n int")
    found = with_tokens(rows, key, {"a": ("x", "account"), "b": ("y", "customer")})
    token = lambda kind, x: None if x is None else hmac.new(key, f"{kind}:{x}".encode(), hashlib.sha256).hexdigest()
    want = [(token("account", x), token("customer", x), i) for i, x in enumerate(values)]
    assert sorted(map(tuple, found.collect()), key=lambda x: x[2]) == want


def test_the_key_shows_in_no_plan(spark, capsys):
    found = with_tokens(spark.range(3).selectExpr("cast(id as string) as a"), KEYS[0], {"a": ("x", "account")})
    found.explain("extended")
    plan = capsys.readouterr().out.lower().replace(" ", "")
    pads = [bytes(x ^ mark for x in KEYS[0]) for mark in (0, 0x36, 0x5C)]
    assert "sha2" in plan and not any(x.hex() in plan for x in pads)


def test_short_keys_are_refused(spark):
    with pytest.raises(ValueError, match="at least"):
        with_tokens(spark.range(1), b"short", {})


def test_released_tables_join_as_the_originals(spark, any_tables_dir, scratch_dir):
    released = jobs.ledger_release(spark, any_tables_dir, KEYS[0], scratch_dir)
    holders = spark.read.parquet(f"{scratch_dir}/holders")
    assert holders.columns == ["account_token", "birth_year"]
    ledger, master = (read_table(spark, any_tables_dir, x) for x in ("ledger_entries", "account_holders"))
    assert released.count() == ledger.count() and holders.count() == master.count()
    sizes = lambda left, right, key: sorted(r["count"] for r in left.join(right, key).groupBy(key).count().collect())
    assert sizes(released, holders, "account_token") == sizes(ledger, master, "customer_code")
    kept = ["txn_date", "amount", "currency", "txn_type"]
    plain = lambda rows: Counter(str(tuple(r)) for r in rows.select(kept).collect())
    assert plain(released) == plain(ledger)


def test_profile_counts_values_exactly(spark):
    hour = dt.datetime(2025, 3, 4, 5, tzinfo=dt.timezone.utc)
    nan = float("nan")
    rows = [("a", 0.0, hour), ("A", -0.0, hour), ("", nan, None), ("a ", nan, hour), ("a", nan, None), (None, None, None)]
    table = spark.createDataFrame(rows, "`a.b` string, x double, t timestamp")
    empty = table.limit(0)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile_columns({"full": table, "none": empty}).collect()}
    assert found == {
        ("full", "a.b"): (6, 1, 4, 2),
        ("full", "x"): (6, 1, 2, 3),
        ("full", "t"): (6, 3, 1, 3),
        ("none", "a.b"): (0, 0, 0, 0),
        ("none", "x"): (0, 0, 0, 0),
        ("none", "t"): (0, 0, 0, 0),
    }


def test_profile_of_the_input_tables(spark, any_tables_dir):
    assert_same_rows(jobs.input_profile_job(spark, any_tables_dir), run_sql(any_tables_dir, jobs.INPUT_PROFILE_SQL))
