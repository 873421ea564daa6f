"""As-of readings within a site, level shifts and ledger totals, with known results."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import median

import pytest

from compare import assert_same_rows, run_sql
from tessera.operators.asof import latest_from_others
from tessera.operators.levels import best_runs, level_shifts
from tessera.operators.totals import ledger_totals
from tessera.plans import ledger, sensors
from tessera.sources.tables import LEDGER_SCHEMA, READING_SCHEMA, SENSOR_SCHEMA

START = datetime(2024, 3, 1)


def test_asof_matches_reference(spark, any_tables_dir):
    assert_same_rows(sensors.site_readings_asof(spark, any_tables_dir), run_sql(any_tables_dir, sensors.SITE_READINGS_ASOF_SQL))


@pytest.mark.parametrize("minutes,count", [(6, 80), (600, 300), (20_000, 200)])
def test_asof_equals_looking_at_all_readings(spark, minutes, count):
    rng = random.Random(minutes)
    places = {"s1": "A", "s2": "A", "s3": "A", "s4": "B", "s5": "B", "s6": None, "s7": "C"}
    names = [*places, "unknown", *["s4"] * 20]  # s4 sends most
    values = [None, float("nan"), float("inf"), 1.0, 2.0, 3.0]
    rows = [(rng.choice(names), START + timedelta(minutes=rng.randrange(minutes)), rng.choice(values)) for _ in range(count)]
    registry = spark.createDataFrame([(x, site, None, None, None) for x, site in places.items()], SENSOR_SCHEMA)
    found = latest_from_others(spark.createDataFrame(rows, READING_SCHEMA), registry).collect()

    def match(sensor, ts):
        others = [
            (-(t - START).total_seconds(), s, -v, t) for s, t, v in rows
            if v in (1, 2, 3) and s != sensor and t <= ts and places.get(s) and places.get(s) == places.get(sensor)
        ]
        return (min(others)[1], min(others)[3], -min(others)[2]) if others else (None, None, None)

    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((s, t, v, *match(s, t))) for s, t, v in rows)


def cheapest_cut(values):
    """The best runs by trying every cut."""
    price = 10 * median([abs(a - b) for a, b in zip(values, values[1:])] or [0])
    options = []
    for count in range(max(1, len(values) // 3)):
        for cuts in combinations(range(1, len(values)), count):
            edges = [0, *cuts, len(values)]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if count == 0 or min(map(len, parts)) >= 3:
                options.append((sum(abs(x - median(part)) for part in parts for x in part) + price * len(parts), count, edges[:-1]))
    return min(options)[2]


def test_runs_cost_least():
    rng = random.Random(5)
    for _ in range(300):
        steps = [rng.choice([0, 0, 8, 20]) for _ in range(4)]
        values = [float(steps[i // 3] + rng.randint(0, 2)) for i in range(rng.randint(1, 12))]  # whole numbers tie exactly
        assert best_runs(values) == cheapest_cut(values), values


def test_a_planted_shift_is_found_and_a_spike_is_not(spark):
    rows = []
    for day in range(28):
        level = 10.0 if day < 12 else 14.0
        for hour in range(24):
            value = 500.0 if (day, hour) == (5, 3) else level + (hour + day) % 5 / 10
            rows.append(("a", START + timedelta(days=day, hours=hour), value))
        rows.append(("b", START + timedelta(days=day), 90.0 if day == 9 else 1.0 + day % 2 / 100))
    rows += [("c", START, None), ("c", START, float("nan")), ("d", START, 3.0), ("d", START, 4.0)]
    found = level_shifts(spark.createDataFrame(rows, READING_SCHEMA)).orderBy("sensor_id", "start_date").collect()
    last = date(2024, 3, 28)
    assert [(r.sensor_id, r.start_date, r.end_date) for r in found] == [
        ("a", date(2024, 3, 1), date(2024, 3, 12)), ("a", date(2024, 3, 13), last), ("b", date(2024, 3, 1), last),
        ("d", date(2024, 3, 1), date(2024, 3, 1)),
    ]
    assert [r.level for r in found] == pytest.approx([10.2, 14.2, 1.005, 3.5])


def test_ledger_totals_match_reference(spark, any_tables_dir):
    assert_same_rows(ledger.ledger_totals(spark, any_tables_dir), run_sql(any_tables_dir, ledger.LEDGER_TOTALS_SQL))


def test_subtotals_differ_from_missing_values(spark):
    rows = [
        ("1", date(2024, 1, 5), "a", 0.1, " eur", "Bizum"), ("1", date(2024, 1, 9), "a", 0.205, "EUR", "Bizum"),
        ("1", None, "a", 5.0, None, "Bizum"), ("1", None, "a", float("inf"), None, "Bizum"), ("1", None, "a", float("nan"), "USD", None),
    ]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in ledger_totals(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert found["", None, None, None] == (5, 5.31)
    assert found["currency", None, None, None] == (2, 5.0) and found["currency", "EUR", None, None] == (2, 0.31)
    assert found["currency", "USD", None, None] == (1, None)
    assert found["currency,txn_type,month", None, "Bizum", None] == (2, 5.0)
    assert found["month", None, None, date(2024, 1, 1)] == (2, 0.31) and found["month", None, None, None] == (3, 5.0)
