"""Hand-built access-log lines. Addresses, paths and agents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.accesslog import query_params
from tessera.functions.utc import utc_day_text, utc_hour
from tessera.operators import accesslog as ops
from tessera.operators.topk import top_k, top_k_per_group

BASE = '192.0.2.1 - - [05/Mar/2021:10:00:00 +0000] "GET /a HTTP/1.1" 200 12'


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("value", StringType())]))


def test_query_params(spark):
    df = spark.createDataFrame([(u,) for u in ["/a", "/a?", "/a?x=1?y", "/a?x=1#f", "?", "/a?b=%C3%B1"]], "url string")
    got = [r[0] for r in df.select(query_params("url")).collect()]
    assert got == [None, "", "x=1", "x=1#f", "", "b=%C3%B1"]


def test_parse_variants(spark):
    values = [
        BASE,
        BASE.replace(" 12", " -"),
        BASE + ' "https://ref.example/" "Agent/1.0"',
        BASE.replace("- - [", "- someone ["),
        BASE.replace("HTTP/1.1", "HTTP/2.0"),
        "  " + BASE,
        "﻿" + BASE,
    ]
    parsed = ops.parse_lines(lines(spark, values)).collect()
    assert all(p.method == "GET" and p.url == "/a" and p.status_code == "200" for p in parsed)
    assert parsed[1].response_size == "-"
    assert parsed[5].ip == "192.0.2.1"
    assert parsed[6].ip == "﻿192.0.2.1"
    clean = ops.clean(ops.parse_lines(lines(spark, values))).collect()
    # Referrer, user and protocol are not kept, so those lines repeat the base line.
    assert sorted(r.ip for r in clean) == ["192.0.2.1", "192.0.2.1", "﻿192.0.2.1"]


def test_bad_lines_and_reasons(spark):
    bad_time = [
        BASE.replace("05/Mar", "31/Feb"),
        BASE.replace("05/Mar", "5/Mar"),
        BASE.replace("05/Mar", "05/Ene"),
    ]
    no_match = ["", "junk line \x00 ☃", '192.0.2.1 - - [05/Mar/2021:10:00:00 +0000] "-" 408 -', BASE.replace(" 200 ", " 2000 ")]
    values = [BASE] + bad_time + no_match + [BASE]
    df = lines(spark, values)
    assert ops.clean_lines(df).count() == 1
    rejects = ops.rejects(df).collect()
    reasons = {r.value: r.reason for r in rejects}
    assert len(rejects) == len(bad_time) + len(no_match)
    assert all(reasons[v] == "bad_timestamp" for v in bad_time)
    assert all(reasons[v] == "no_match" for v in no_match)


def test_offsets_hours_and_days(spark):
    values = [
        BASE,
        BASE.replace("10:00:00 +0000", "11:00:00 +0100"),  # same instant, other text: kept
        BASE.replace("05/Mar/2021:10:00:00 +0000", "05/Mar/2021:00:30:00 +0200"),
    ]
    clean = ops.clean_lines(lines(spark, values))
    assert clean.count() == 3
    rows = clean.select("timestamp_str", utc_hour("timestamp").alias("h"), utc_day_text("timestamp").alias("d")).collect()
    got = {r.timestamp_str: (r.h, r.d) for r in rows}
    assert got["05/Mar/2021:00:30:00 +0200"] == (22, "2021-03-04")
    assert got["05/Mar/2021:11:00:00 +0100"] == (10, "2021-03-05")


def test_hour_does_not_follow_session_zone(spark):
    clean = ops.clean_lines(lines(spark, [BASE]))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = clean.select(utc_hour("timestamp").alias("h"), utc_day_text("timestamp").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.h, row.d) == (10, "2021-03-05")


def test_error_statuses(spark):
    values = [BASE.replace(" 200 ", f" {s} ").replace("/a", f"/s{s}") for s in ("399", "400", "599", "600")]
    clean = ops.clean_lines(lines(spark, values))
    from tessera.functions.accesslog import is_error_status

    assert sorted(r.status_code for r in clean.where(is_error_status()).collect()) == ["400", "599"]


def test_top_k_ties_and_groups(spark):
    df = spark.createDataFrame(
        [("d1", "/b"), ("d1", "/a"), ("d1", "/c"), ("d1", "/c"), ("d2", "/z"), ("d2", "/y")], "date string, url string"
    )
    assert [tuple(r) for r in top_k(df, ["url"], 2).collect()] == [("/c", 2), ("/a", 1)]
    per_day = top_k_per_group(df, ["date"], ["url"], 2).orderBy("date", "rank").collect()
    assert [(r.date, r.url, r["count"], r["rank"]) for r in per_day] == [
        ("d1", "/c", 2, 1),
        ("d1", "/a", 1, 2),
        ("d2", "/y", 1, 1),
        ("d2", "/z", 1, 2),
    ]


def test_approx_top_pages_bounds(spark, tables_dir):
    from pyspark.sql import functions as F

    from tessera.plans import weblogs

    clean = weblogs.weblog_clean(spark, tables_dir)
    exact = {r.url: r["count"] for r in clean.groupBy("url").agg(F.count(F.lit(1)).alias("count")).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    approx = weblogs.top_pages_approx(spark, tables_dir).collect()
    assert len(approx) == min(10, len(exact))
    assert [r.est_count for r in approx] == sorted((r.est_count for r in approx), reverse=True)
    for r in approx:
        assert abs(r.est_count - exact[r.url]) <= 0.001 * n
        assert exact[r.url] >= tenth - 0.002 * n
    listed = {r.url for r in approx}
    assert all(u in listed for u, c in exact.items() if c > tenth + 0.002 * n)


def test_archive_date_is_utc_text(spark):
    rows = ops.with_archive_date(ops.clean_lines(lines(spark, [BASE.replace("10:00:00 +0000", "23:30:00 -0500")]))).first()
    assert rows.date == "2021-03-06"
    assert rows.timestamp.replace(tzinfo=None) == dt.datetime(2021, 3, 6, 4, 30)
