"""Incidents, page flow and daily sketches of the access log, with known results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from compare import assert_same_rows, run_sql
from tessera.operators import daily_sketches
from tessera.operators.pageflow import page_flow_rank
from tessera.operators.runs import requests_in_incidents, runs
from tessera.plans import weblogs

CLEAN = "ip string, timestamp_str string, method string, url string, status_code string, response_size string, timestamp timestamp"
NOON = datetime(2024, 3, 1, 12)


def request(minute: float, url: str = "/a", status: str = "200", ip: str = "1", size: str = "5"):
    when = NOON + timedelta(minutes=minute)
    return (ip, str(when), "GET", url, status, size, when)


def test_incidents_match_reference(spark, any_tables_dir):
    assert_same_rows(weblogs.requests_in_incidents(spark, any_tables_dir), run_sql(any_tables_dir, weblogs.REQUESTS_IN_INCIDENTS_SQL))


def test_incidents_of_one_page(spark):
    errors = [0, 10, 20, 95, 200, 200, 500, 510.001]  # three in a row, one alone, two at once, two apart
    rows = [request(x, status="404", size=str(i)) for i, x in enumerate(errors)]
    rows += [request(x) for x in (-1, 0, 5, 20, 21, 95, 200, 505)] + [request(5, "/b")]
    found = requests_in_incidents(spark.createDataFrame(rows, CLEAN)).collect()
    minutes = Counter((r.timestamp - NOON).total_seconds() / 60 for r in found)
    assert minutes == {0: 2, 5: 1, 10: 1, 20: 2, 200: 3}
    spans = {((r.incident_start - NOON).seconds / 60, (r.incident_end - NOON).seconds / 60) for r in found}
    assert spans == {(0, 20), (200, 200)}


def test_requests_meet_incidents_without_a_cartesian_product(spark, tables_dir, shuffle_joins):
    plan = weblogs.requests_in_incidents(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_runs_last_as_long_as_events_follow(spark):
    events = spark.createDataFrame([(NOON + timedelta(minutes=9 * i),) for i in range(900)] + [(NOON - timedelta(days=2),)], "t timestamp")
    found = runs(events.withColumn("k", events.t.isNull()), ["k"], "t", 10).orderBy("run_start").collect()
    assert [(r.run_start, r.run_end, r.events) for r in found] == [
        (NOON - timedelta(days=2), NOON - timedelta(days=2), 1), (NOON, NOON + timedelta(minutes=9 * 899), 900)
    ]


def plain_ranks(rows):
    rows, out = sorted((r.ip, r.timestamp, r.url) for r in rows), defaultdict(Counter)
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0] and b[1] - a[1] <= timedelta(minutes=30):
            out[a[2]][b[2]] += 1
    pages = {r[2] for r in rows}
    ranks = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(200):
        lost = sum(x for page, x in ranks.items() if page not in out)
        new = dict.fromkeys(pages, (0.15 + 0.85 * lost) / len(pages))
        for page, steps in out.items():
            for following, n in steps.items():
                new[following] += 0.85 * ranks[page] * n / sum(steps.values())
        ranks = new
    return {page: (sum(out[page].values()) if page in out else 0, x) for page, x in ranks.items()}


def test_ranks_solve_their_equations(spark, tables_dir):
    expected = plain_ranks(weblogs.weblog_clean(spark, tables_dir).collect())
    found = weblogs.page_flow_rank(spark, tables_dir).collect()
    assert len(found) == len(expected) and sum(r["rank"] for r in found) == pytest.approx(1)
    for r in found:
        assert (r.steps_out, r["rank"]) == (expected[r.url][0], pytest.approx(expected[r.url][1], rel=1e-3))


def test_ranks_of_loops_and_dead_ends(spark, monkeypatch):
    from tessera.operators import pageflow

    monkeypatch.setattr(pageflow, "STEPS_TOGETHER", 2)  # pages with many targets are split
    rows = [request(i, "/loop", ip="a") for i in range(5)]
    rows += [request(i, x, ip="b") for i, x in enumerate(["/x", "/y"] * 4)]
    rows += [request(50 * i, f"/alone{i}", ip="c") for i in range(3)]
    rows += [request(2 * i + j, x, ip=f"d{i}") for i in range(5) for j, x in enumerate(["/home", f"/end{i}"])]
    rows += [request(59, "/late", ip="e"), request(61, "/later", ip="e")]  # over the full hour
    clean = spark.createDataFrame(rows, CLEAN)
    expected = plain_ranks(clean.collect())
    found = {r.url: (r.steps_out, pytest.approx(r["rank"], rel=1e-3)) for r in page_flow_rank(clean).collect()}
    assert found == expected and found["/late"][0] == 1
    assert page_flow_rank(clean.where("false")).count() == 0


def test_size_quantiles_of_every_week(spark, tables_dir):
    sizes = defaultdict(list)
    for r in weblogs.weblog_clean(spark, tables_dir).collect():
        if r.response_size.isascii() and r.response_size.isdigit():
            sizes[r.timestamp.date()].append(float(r.response_size))
    found = weblogs.response_size_quantiles(spark, tables_dir).collect()
    assert {r.last_day for r in found} == set(sizes)
    for r in found:
        own = [x for back in range(7) for x in sizes.get(r.last_day - timedelta(days=back), [])]
        assert r.responses == len(own) and min(own) <= r.p50 <= r.p95 <= r.p99 <= max(own)
        for value, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert sum(x < value for x in own) <= (q + 0.01) * len(own)
            assert sum(x <= value for x in own) >= (q - 0.01) * len(own)


def test_visitors_of_days_weeks_and_months(spark, tables_dir):
    seen = defaultdict(set)
    for r in weblogs.weblog_clean(spark, tables_dir).collect():
        day = r.timestamp.date()
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            seen[period, start].add(r.ip)
    found = {(r.period, r.period_start): r.visitors for r in weblogs.visitors_by_period(spark, tables_dir).collect()}
    assert found.keys() == seen.keys()
    assert all(abs(found[x] - len(ips)) <= max(1, 0.05 * len(ips)) for x, ips in seen.items())


def test_a_later_batch_joins_the_stored_days(spark, scratch_dir):
    rows = [request(i, ip=str(i % 7), size=str(i)) for i in range(100)] + [request(0, size="-", ip="x")]
    for part in (rows[:40], rows[40:]):
        daily_sketches.add_days(spark.createDataFrame(part, CLEAN), f"{scratch_dir}/days")
    days = daily_sketches.read_days(spark, f"{scratch_dir}/days")
    assert {(r.period, r.visitors) for r in daily_sketches.visitors_by_period(days).collect()} == {("day", 8), ("week", 8), ("month", 8)}
    week = daily_sketches.weekly_size_quantiles(days).collect()
    assert [(r.last_day, r.responses) for r in week] == [(date(2024, 3, 1), 100)] and week[0].p50 in (49, 50)
    # Stored days answer a range of any length without the log.
    ranges = spark.createDataFrame([(date(2024, 2, 1), date(2024, 4, 1)), (date(2023, 1, 1), date(2023, 1, 2))], "first_day date, last_day date")
    assert [r.responses for r in daily_sketches.size_quantiles(days, ranges).collect()] == [100]
