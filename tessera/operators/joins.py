"""Left joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task, so a key holding a third of the
rows (a house account, an uptime probe, a NULL key) makes one task do a third of the work.
``balanced_left_join`` spreads such keys:

* **Hot keys**, each holding at least ``1 / max_hot_keys`` of the left rows, are found in one
  pass by a frequent-items sketch. Their left rows are dealt over as many salts as there are
  shuffle partitions, and their lookup rows are repeated once for each salt.
* **NULL keys** match nothing, so their rows are dealt over all partitions.
* All other keys join as usual.

Nothing is broadcast, so the lookup may hold any number of rows for a hot key. Result rows are
exactly those of ``left.join(right, keys, "left")``: a key with several right rows multiplies
its left rows, a key with none keeps them with NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000
# The sketch follows this many keys for each hot one, which keeps its error well under the
# share that makes a key hot.
TRACKED_PER_HOT_KEY = 10
# Largest lookup broadcast to every task when a caller asks for a broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SALT = "_tessera_salt"
_JOIN_KEY = "_tessera_join_key"


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def hot_key_hashes(df: DataFrame, keys: Sequence[str], max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> list[int]:
    """``xxhash64`` of every non-NULL key that holds at least ``1 / max_hot_keys`` of ``df``'s rows.

    One pass over the key columns that shuffles only sketches. The list may hold a few keys just
    under that share as well; it never grows with the data.
    """
    if max_hot_keys < 1:
        raise ValueError("max_hot_keys must be at least 1")
    tracked = TRACKED_PER_HOT_KEY * max_hot_keys
    found = (
        df.where(_all_not_null(keys))
        .select(F.xxhash64(*keys).alias("_key"))
        .agg(F.expr(f"approx_top_k(_key, {tracked}, {tracked})").alias("top"), F.count("_key").alias("total"))
        .first()
    )
    return [t["item"] for t in found["top"] or [] if t["count"] * max_hot_keys >= found["total"]]


def balanced_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """``left LEFT JOIN right USING (keys)`` that stays balanced under hot keys.

    Output columns: the keys, the other left columns, then the other right columns. Runs one
    short job over the left keys to find the hot ones; where ``left`` is itself the result of
    joins, ``count_in`` may name the table its keys came from, which is cheaper to read. Key columns whose types differ between
    the sides compare as Spark compares them, and then only NULL keys are spread.
    """
    keys = list(keys)
    right_cols = [c for c in right.columns if c not in keys]
    clash = [c for c in right_cols if c in left.columns]
    if clash:
        raise ValueError(f"columns {clash} exist on both sides of the join on {keys}; rename one side")
    left_cols = [c for c in left.columns if c not in keys]

    same_types = all(left.schema[k].dataType == right.schema[k].dataType for k in keys)
    hot = hot_key_hashes(left if count_in is None else count_in, keys, max_hot_keys) if same_types else []
    is_hot = F.xxhash64(*keys).isin(hot) if hot else F.lit(False)
    salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # The salt of a spread row hashes its content with its input partition: independent of
    # row order, so a retried task salts every row as before, and copies of one row still
    # spread across the input partitions.
    content = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in left.columns])
    salt = F.when(~_all_not_null(keys), content).when(is_hot, F.pmod(content, F.lit(salts))).otherwise(F.lit(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))

    # The salt travels inside one struct key with the join keys. As a separate key column a
    # constant salt would be folded into a join condition, and the shuffle would then hash on
    # the keys alone, sending all rows with a NULL key to one task again.
    def join_key(salt: Column) -> Column:
        return F.struct(*[F.col(k).alias(k) for k in keys], salt.cast("long").alias(_SALT)).alias(_JOIN_KEY)

    salted = left.select("*", join_key(salt))
    repeated = right.where(_all_not_null(keys)).select("*", F.explode(copies).alias(_SALT))
    lookup = repeated.select(join_key(F.col(_SALT)), *right_cols)
    return salted.join(lookup, _JOIN_KEY, "left").select(*keys, *left_cols, *right_cols)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when all of ``df`` takes at most ``max_bytes`` as text, measured in one pass over it."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def small_lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Left join to a lookup expected to be small: broadcast when it is measured to take at most
    ``max_bytes``, otherwise the balanced shuffle join."""
    keys = list(keys)
    if fits_broadcast(right, max_bytes):
        return left.join(F.broadcast(right), keys, "left")
    return balanced_left_join(left, right, keys, max_hot_keys, count_in)


@dataclass(frozen=True)
class Lookup:
    """One lookup of an enrichment chain.

    ``on`` maps main-table columns to lookup columns (a list means equal names). The lookup's
    key columns are renamed to the main table's names, so they appear once in the result.
    ``broadcast=True`` asks for a map-side join (for reference lists); it is honoured only
    when the lookup is measured to take at most ``DEFAULT_BROADCAST_BYTES``, and falls back to
    ``balanced_left_join`` otherwise, as every other lookup does.
    """

    table: DataFrame
    on: Sequence[str] | dict[str, str]
    broadcast: bool = False

    def key_map(self) -> dict[str, str]:
        return dict(self.on) if isinstance(self.on, dict) else {k: k for k in self.on}


def enrich(
    main: DataFrame,
    lookups: Sequence[Lookup],
    repartition_key: str | Sequence[str] | None = None,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join each lookup in order; a lookup may use columns an earlier one added.

    Rows of ``main`` are never dropped; a key with several lookup rows multiplies them;
    NULL keys match nothing. Output columns: ``main``'s columns in order, then each
    lookup's non-key columns. ``repartition_key`` optionally hash-partitions ``main``
    first (off by default: hashing alone leaves a hot key in one partition).
    """
    result = main
    if repartition_key:
        cols = [repartition_key] if isinstance(repartition_key, str) else list(repartition_key)
        result = result.repartition(*cols)
    for lookup in lookups:
        mapping = lookup.key_map()
        missing = [k for k in mapping if k not in result.columns]
        if missing:
            raise ValueError(f"lookup keys {missing} are not columns of the table being enriched")
        renamed = lookup.table.select(
            *[F.col(rk).alias(mk) for mk, rk in mapping.items()],
            *[F.col(c) for c in lookup.table.columns if c not in mapping.values()],
        )
        order = list(result.columns)
        keys = list(mapping)
        extra = [c for c in renamed.columns if c not in keys]
        clash = [c for c in extra if c in order]
        if clash:
            raise ValueError(f"columns {clash} exist on both sides of the join on {keys}; rename one side")
        count_in = main if set(keys) <= set(main.columns) else result
        join = small_lookup_join if lookup.broadcast else balanced_left_join
        joined = join(result, renamed, keys, max_hot_keys=max_hot_keys, count_in=count_in)
        result = joined.select(*order, *extra)
    return result
