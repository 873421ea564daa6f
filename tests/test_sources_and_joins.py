"""Enrichment, balanced joins, files, the archive and synthetic ledgers.

All table contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import Lookup, balanced_left_join, enrich, hot_key_hashes
from tessera.sources.archive import read_archive, write_archive
from tessera.sources.synthetic import (
    ALWAYS_POSITIVE,
    CURRENCIES,
    TXN_TYPES,
    synthetic_ledger,
    synthetic_ledger_from_codes,
    synthetic_ledger_like,
)
from tessera.sources.tables import LEDGER_SCHEMA, read_table


def parcels(spark):
    rows = [("p-7", "north", 1.5), ("p-8", "quay", 0.4), ("p-9", "north", 12.0), ("p-10", "hill", 3.2)]
    return spark.createDataFrame(rows, "parcel string, depot string, kg double")


def test_enrich_chain(spark):
    depots = spark.createDataFrame([("north", "road"), ("quay", "sea"), ("unused", "rail")], "depot string, route string")
    routes = spark.createDataFrame([("road", 2), ("rail", 3)], "route string, days long")
    out = enrich(parcels(spark), [Lookup(depots, ["depot"], broadcast=True), Lookup(routes, ["route"])], "parcel")
    rows = {r.parcel: (r.route, r.days) for r in out.collect()}
    assert set(out.columns) == {"parcel", "depot", "kg", "route", "days"}
    assert rows == {"p-7": ("road", 2), "p-8": ("sea", None), "p-9": ("road", 2), "p-10": (None, None)}


def test_enrich_edge_cases(spark):
    assert enrich(parcels(spark), []).collect() == parcels(spark).collect()
    main = spark.createDataFrame([(1, "x", 1), (2, "x", 2), (3, None, 1)], "id long, k1 string, k2 long")
    lookup = spark.createDataFrame([("x", 1, "hit"), ("x", 3, "other")], "a string, b long, v string")
    out = {r.id: r.v for r in enrich(main, [Lookup(lookup, {"k1": "a", "k2": "b"})]).collect()}
    assert out == {1: "hit", 2: None, 3: None}  # both columns must match; a NULL key is kept
    chained = spark.createDataFrame([("hit", "deep")], "v string, w string")
    out2 = enrich(main, [Lookup(lookup, {"k1": "a", "k2": "b"}), Lookup(chained, ["v"])])
    assert {r.id: r.w for r in out2.collect()} == {1: "deep", 2: None, 3: None}
    clash = spark.createDataFrame([("x", 1)], "k1 string, id long")
    with pytest.raises(ValueError):
        enrich(main, [Lookup(clash, ["k1"])])


def test_balanced_join_matches_plain_join_under_a_hot_key(spark):
    # One key holds most rows, one is NULL, one has two lookup rows, one has none.
    left_rows = [("hot", i) for i in range(300)] + [(None, i) for i in range(40)] + [("dup", 1), ("miss", 2), ("cold", 3)]
    left = spark.createDataFrame(left_rows, "k string, n long").repartition(4)
    right = spark.createDataFrame([("hot", "H"), ("dup", "D1"), ("dup", "D2"), ("cold", "C")], "k string, v string")
    hot = left.where("k = 'hot'").select(F.xxhash64("k")).first()[0]
    assert hot_key_hashes(left, ["k"], 2) == [hot]
    plain = sorted(map(tuple, left.join(right, "k", "left").collect()), key=str)
    for limit in (1, 2, 1000):
        balanced = sorted(map(tuple, balanced_left_join(left, right, ["k"], max_hot_keys=limit).collect()), key=str)
        assert balanced == plain


def test_hot_rows_do_not_meet_in_one_task(shuffle_joins):
    spark = shuffle_joins
    rows = [("hot", i) for i in range(4000)] + [(f"k{i}", i) for i in range(400)]
    left = spark.createDataFrame(rows, "k string, n long").repartition(8)
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", "x") for i in range(400)], "k string, v string")
    joined = balanced_left_join(left, right, ["k"], max_hot_keys=10)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 2000
    plain = left.join(right, "k", "left")
    assert max(r["count"] for r in plain.groupBy(F.spark_partition_id().alias("p")).count().collect()) >= 4000
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))


def test_archive_prunes_days(spark, scratch_dir):
    from tessera.operators import accesslog as ops

    base = '198.51.100.7 - - [{d}/Mar/2024:12:00:00 +0000] "GET /p HTTP/1.1" 200 1'
    lines = spark.createDataFrame([(base.format(d=f"{d:02d}"),) for d in range(1, 21)], "value string")
    rows = ops.with_archive_date(ops.clean_lines(lines))
    root = os.path.join(scratch_dir, "archive")
    write_archive(rows, root)
    assert len([d for d in os.listdir(root) if d.startswith("date=")]) == 20
    week = read_archive(spark, root, "2024-03-10", "2024-03-16")
    assert dict(week.dtypes)["date"] == "string"
    assert sorted(r.date for r in week.collect()) == [f"2024-03-{d}" for d in range(10, 17)]
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-03-10" in plan


def test_synthetic_ledger_is_reproducible_and_in_domain(spark):
    a = synthetic_ledger(spark, 3000, seed=7, partitions=1)
    b = synthetic_ledger(spark, 3000, seed=7, partitions=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.schema == LEDGER_SCHEMA or [f.name for f in a.schema] == [f.name for f in LEDGER_SCHEMA]
    rows = a.collect()
    assert all("0001" <= r.customer_id <= "0500" and len(r.customer_id) == 4 for r in rows)
    assert all(dt.date(2022, 1, 1) <= r.txn_date <= dt.date(2025, 12, 31) for r in rows)
    assert all(100 <= abs(r.amount) <= 10000 and round(abs(r.amount), 2) == abs(r.amount) for r in rows)
    assert all(r.amount > 0 for r in rows if r.txn_type in ALWAYS_POSITIVE)
    assert any(r.amount < 0 for r in rows)
    assert {r.currency for r in rows} == set(CURRENCIES) and {r.txn_type for r in rows} == set(TXN_TYPES)
    assert len({r.customer_code for r in rows}) <= 500
    assert synthetic_ledger(spark, 50, seed=8).collect() != synthetic_ledger(spark, 50, seed=7).collect()


def test_a_ledger_like_the_given_one_is_as_busy_but_names_nobody(spark, tables_dir):
    entries = read_table(spark, tables_dir, "ledger_entries")
    invented = synthetic_ledger_like(entries.repartition(7), seed=3)
    shape = ["txn_date", "currency", "txn_type"]
    assert invented.select(shape).exceptAll(entries.select(shape)).count() == 0 and invented.count() == entries.count()
    assert invented.exceptAll(synthetic_ledger_like(entries, seed=3)).count() == 0
    assert invented.join(entries, ["customer_code"], "semi").count() == 0
    assert invented.select("customer_code").distinct().count() <= 500 and invented.where("amount is null").count() == 0


def test_synthetic_codes_come_from_holders(spark):
    codes = spark.createDataFrame([(f"{10000000 + i}{chr(65 + i % 26)}",) for i in range(37)] + [(None,)], "customer_code string")
    a = synthetic_ledger_from_codes(spark, 2000, 3, codes, partitions=1)
    b = synthetic_ledger_from_codes(spark, 2000, 3, codes.repartition(5), partitions=6)
    assert a.count() == 2000
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    allowed = {r.customer_code for r in codes.collect() if r.customer_code}
    used = {r.customer_code for r in a.collect()}
    assert used <= allowed and len(used) > 30
    assert a.where(F.col("customer_code").isNull() | F.col("amount").isNull()).count() == 0
