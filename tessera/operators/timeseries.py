"""Time-window statistics, rolling baselines and outlier flags.

``window_stats`` assigns every row to each half-open window ``[start, end)`` holding its time
(windows aligned to 1970-01-01 00:00 UTC; tumbling when slide equals duration, overlapping
when it is shorter) and computes per group and window the average, sum and sample standard
deviation of the metric. NaN counts as NULL; NULL times are dropped.

``rolling_stats`` orders each group's windows by start and looks back over the current and
up to ``n - 1`` preceding *existing* windows (gaps are not counted): the mean of window
means, the sum of window sums and the sample deviation of window means.

``flag_outliers`` marks a window whose mean lies strictly more than ``threshold`` rolling
deviations from the rolling mean, false when anything is NULL.

Scale notes. The window aggregation is a partial (map-side) aggregation, so a hot group is
reduced before the shuffle; sliding windows multiply rows by ``duration / slide`` before
that reduction, so only the key, time and metric columns are kept. The rolling step sees one
row per window, far fewer than input rows; with no group columns it runs in one partition,
which is acceptable because it holds one row per window of the whole series.

``window_partials`` / ``merge_partials`` split the statistics into mergeable parts (count,
mean, sum of squared deviations) so a large table can be reduced per sensor and window
*before* a lookup join, and re-grouped by the looked-up columns afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.money import nan_to_null
from tessera.functions.utc import as_instant

STAT_COLUMNS = ("avg_metric", "sum_metric", "stddev_metric")
ROLLING_COLUMNS = ("rolling_avg", "rolling_sum", "rolling_stddev")


def _time_instant(df: DataFrame, time_col: str) -> Column:
    dtype = df.schema[time_col].dataType.typeName()
    return as_instant(F.col(time_col), dtype)


def _windowed(df: DataFrame, time_col: str, group_cols: Sequence[str], metric: Column, duration: str, slide: str | None) -> DataFrame:
    t = _time_instant(df, time_col)
    w = F.window(t, duration, slide or duration)
    return df.where(t.isNotNull()).select(
        *group_cols, w.alias("_w"), nan_to_null(metric).cast("double").alias("_m")
    )


# Relative size of what rounding adds to an average of doubles.
ROUNDING = 1e-12


def window_stats(
    df: DataFrame,
    time_col: str,
    group_cols: Sequence[str],
    metric_col: str | Column,
    duration: str,
    slide: str | None = None,
) -> DataFrame:
    """Per group and time window: ``avg_metric``, ``sum_metric``, ``stddev_metric`` (sample).

    Columns: the group columns, ``window_start``, ``window_end``, then the three statistics.
    """
    group_cols = list(group_cols)
    metric = F.col(metric_col) if isinstance(metric_col, str) else metric_col
    rows = _windowed(df, time_col, group_cols, metric, duration, slide)
    return rows.groupBy(*group_cols, "_w").agg(
        F.avg("_m").alias("avg_metric"),
        F.sum("_m").alias("sum_metric"),
        F.stddev_samp("_m").alias("stddev_metric"),
    ).select(
        *group_cols,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *STAT_COLUMNS,
    )


def window_partials(
    df: DataFrame,
    time_col: str,
    group_cols: Sequence[str],
    metric_col: str | Column,
    duration: str,
    slide: str | None = None,
) -> DataFrame:
    """Mergeable per-window parts: ``_n`` (non-NULL values), ``_mean``, ``_m2`` (sum of
    squared deviations from the mean) and ``_sum``."""
    group_cols = list(group_cols)
    metric = F.col(metric_col) if isinstance(metric_col, str) else metric_col
    rows = _windowed(df, time_col, group_cols, metric, duration, slide)
    return rows.groupBy(*group_cols, "_w").agg(
        F.count("_m").alias("_n"),
        F.avg("_m").alias("_mean"),
        (F.var_pop("_m") * F.count("_m")).alias("_m2"),
        F.sum("_m").alias("_sum"),
    )


def merge_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Combine window parts under coarser groups into the three statistics.

    The group's mean comes first, then M2 = sum(M2_i + n_i * (mean_i - mean)^2): no two large
    numbers are subtracted, so small deviations around a large mean stay exact. A group whose
    parts hold no value gets NULLs.
    """
    group_cols = list(group_cols)
    whole = Window.partitionBy(*group_cols, "_w")
    mean = F.sum(F.col("_n") * F.col("_mean")).over(whole) / F.nullif(F.sum("_n").over(whole), F.lit(0))
    shifted = partials.withColumn("_all", mean)
    apart = F.col("_mean") - F.col("_all")
    merged = shifted.groupBy(*group_cols, "_w").agg(
        F.sum("_n").alias("n"),
        F.sum("_sum").alias("s"),
        F.max("_all").alias("mean"),
        F.sum(F.col("_m2") + F.col("_n") * apart * apart).alias("m2"),
    )
    mean = F.col("mean")
    var = F.col("m2") / F.nullif(F.col("n") - 1, F.lit(0))
    return merged.select(
        *group_cols,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.when(F.col("n") > 0, mean).alias("avg_metric"),
        F.when(F.col("n") > 0, F.col("s")).alias("sum_metric"),
        F.when(F.col("n") > 1, F.sqrt(var)).alias("stddev_metric"),
    )


def rolling_stats(stats: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    """Add ``rolling_avg``, ``rolling_sum`` and ``rolling_stddev`` over each group's last ``n``
    existing windows (the current one included)."""
    if n < 1:
        raise ValueError("the rolling frame must hold at least one window")
    w = Window.partitionBy(*group_cols).orderBy("window_start").rowsBetween(1 - n, 0)
    return stats.select(
        "*",
        F.avg("avg_metric").over(w).alias("rolling_avg"),
        F.sum("sum_metric").over(w).alias("rolling_sum"),
        F.stddev_samp("avg_metric").over(w).alias("rolling_stddev"),
    )


def flag_outliers(rolled: DataFrame, threshold: float) -> DataFrame:
    """Add ``is_outlier``: |avg - rolling_avg| > threshold * rolling_stddev, strictly; false
    when any of them is NULL. A gap that is only rounding noise of the averages is none, so a
    constant series has no outliers."""
    gap = F.abs(F.col("avg_metric") - F.col("rolling_avg"))
    noise = ROUNDING * F.greatest(F.abs("avg_metric"), F.abs("rolling_avg"))
    far = (gap > F.lit(float(threshold)) * F.col("rolling_stddev")) & (gap > noise)
    return rolled.select("*", F.coalesce(far, F.lit(False)).alias("is_outlier"))


def temporal_analysis(
    df: DataFrame,
    time_col: str,
    group_cols: Sequence[str],
    metric_col: str | Column,
    duration: str,
    slide: str | None,
    n: int,
    threshold: float,
) -> DataFrame:
    """Window statistics, rolling baseline and outlier flag in one plan."""
    if n < 1:
        raise ValueError("the rolling frame must hold at least one window")
    stats = window_stats(df, time_col, group_cols, metric_col, duration, slide)
    return flag_outliers(rolling_stats(stats, group_cols, n), threshold)


def analyze_stats(stats: DataFrame, group_cols: Sequence[str], n: int, threshold: float) -> DataFrame:
    """Rolling baseline and outlier flag over an existing window-statistics table."""
    return flag_outliers(rolling_stats(stats, group_cols, n), threshold)
