"""Top-k reports: exact (per table and per group) and approximate in one pass.

Ties are broken by the key ascending (code-point order), so results are reproducible.

* ``top_k`` counts per key with a partial aggregation and takes the k best with
  ``orderBy(...).limit(k)``, which Spark plans as ``TakeOrderedAndProject``: each task keeps
  only its k best rows, so there is no global sort.
* ``top_k_per_group`` numbers rows with ``row_number()`` and keeps ``rank <= k``; Spark adds a
  per-partition group limit before the shuffle, so each task sends at most k rows per group.
* ``approx_top_k`` uses Spark's frequent-items sketch aggregate (``approx_top_k``), a mergeable
  summary built map-side in a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def counts(df: DataFrame, key_cols: Sequence[str], count_name: str = "count") -> DataFrame:
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, key_cols: Sequence[str], k: int, count_name: str = "count") -> DataFrame:
    """The k keys with the most rows, as (keys..., count), most frequent first."""
    key_cols = list(key_cols)
    ranked = counts(df, key_cols, count_name)
    return ranked.orderBy(F.col(count_name).desc(), *[F.col(c).asc() for c in key_cols]).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], k: int, count_name: str = "count"
) -> DataFrame:
    """Per group, the k keys with the most rows, numbered 1..k in ``rank``."""
    group_cols, key_cols = list(group_cols), list(key_cols)
    ranked = counts(df, group_cols + key_cols, count_name)
    order = Window.partitionBy(*group_cols).orderBy(F.col(count_name).desc(), *[F.col(c).asc() for c in key_cols])
    return (
        ranked.select("*", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select(*group_cols, *key_cols, count_name, F.col("rank").cast("int").alias("rank"))
    )


# Items the sketch tracks. Its count error is at most 3.5 / (map size) of all rows, with a
# map size of at least this many slots, i.e. below 0.001 of the rows.
APPROX_ITEMS_TRACKED = 10000


def approx_top_k(
    df: DataFrame, key_col: str, k: int, count_name: str = "est_count", items_tracked: int = APPROX_ITEMS_TRACKED
) -> DataFrame:
    """Approximate k most frequent values of one column, with estimated counts, in one pass."""
    sketch = df.agg(F.expr(f"approx_top_k(`{key_col}`, {int(k)}, {int(items_tracked)})").alias("_top"))
    items = sketch.select(F.explode("_top").alias("_i"))
    return items.select(
        F.col("_i.item").alias(key_col), F.col("_i.count").cast("long").alias(count_name)
    ).orderBy(F.col(count_name).desc(), F.col(key_col).asc())
