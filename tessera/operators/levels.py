"""When a sensor's level changed for good: its days cut into runs around one level each."""

from __future__ import annotations

from bisect import insort
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.utc import utc_date

SHORTEST_RUN = 3
#: What one more run costs, in typical day-to-day differences.
RUN_COST = 10
#: Costs that differ by less than this share count as equal.
SAME = 1e-9


def _costs(values: list[float], start: int) -> list[float]:
    """For each end, the sum of distances from the median of ``values[start:end + 1]``.

    A new value adds its distance from the middle of the others: from the middle value, or from the
    stretch between the middle two, where any point is as good a centre.
    """
    ordered: list[float] = []
    total, costs = 0.0, []
    for value in values[start:]:
        if ordered:
            low, high = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
            total += max(low - value, value - high, 0.0)
        insort(ordered, value)
        costs.append(total)
    return costs


def best_runs(values: list[float]) -> list[int]:
    """The first places of the runs that cost least: distances from each run's median, plus
    ``RUN_COST`` typical differences for each run. Of equally good cuts, the one with the fewest
    runs counts, then the one with the earliest starts. Runs have ``SHORTEST_RUN`` values or more,
    unless there are too few to cut."""
    steps = [abs(b - a) for a, b in zip(values, values[1:])]
    price = RUN_COST * median(steps) if steps else 0.0
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for start in range(len(values)):
        if start not in best:
            continue
        spent, starts = best[start]
        for end, cost in enumerate(_costs(values, start), start + 1):
            if end - start < min(SHORTEST_RUN, len(values)):
                continue
            new, old = (spent + cost + price, [*starts, start]), best.get(end)
            same = old is not None and abs(new[0] - old[0]) <= SAME * max(new[0], old[0])
            if old is None or (same and (len(new[1]), new[1]) < (len(old[1]), old[1])) or (not same and new[0] < old[0]):
                best[end] = new
    return best[len(values)][1] if values else []


def _cut(sensor: pa.Table) -> pa.Table:
    days = sensor.sort_by("day").to_pydict()
    starts = best_runs(days["value"])
    ends = [*starts[1:], len(days["value"])]
    return pa.table(
        {
            "sensor_id": days["sensor_id"][: len(starts)],
            "start_date": [days["day"][i] for i in starts],
            "end_date": [days["day"][i - 1] for i in ends],
            "level": [float(median(days["value"][i:j])) for i, j in zip(starts, ends)],
        }
    )


def level_shifts(readings: DataFrame) -> DataFrame:
    """One row per sensor and run of days around one level: sensor_id, start_date, end_date, level.

    Every start after a sensor's first is a shift. Days count by the median of their finite values,
    so single spikes move nothing; days without any are skipped. Only these medians, one for each
    sensor and day, meet in one task for each sensor.
    """
    finite = readings.where(~F.isnan("value") & (F.abs("value") != float("inf")))
    daily = finite.groupBy("sensor_id", utc_date("ts").alias("day")).agg(F.median("value").alias("value"))
    return daily.groupBy("sensor_id").applyInArrow(_cut, "sensor_id string, start_date date, end_date date, level double")
