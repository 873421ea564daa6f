"""Mixing sources to target weights: a token budget handed down a tree of sources.

The tree's levels are columns, such as domain, language and source. Each node shares its
budget among its children by weight. A child that cannot use its share (its documents may be
repeated in at most ``max_epochs`` epochs) leaves the rest to its siblings; only what no
sibling can use goes back to the parent's siblings. A leaf spends its budget on whole epochs
of its documents and on a prefix of one more, each epoch in a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 1000
#: What nodes without a weight of their own get together, next to siblings that have one.
OTHERS_SHARE = 0.05


def child_weights(children: Iterable[tuple], weights: Mapping[tuple, float]) -> dict[tuple, float]:
    """The weights of one node's children: those named in ``weights``, and for all others together
    ``OTHERS_SHARE`` of the named ones' sum. Where none is named, all weigh the same."""
    children = list(children)
    named = {x: weights[x] for x in children if x in weights}
    others = len(children) - len(named)
    each = OTHERS_SHARE * sum(named.values()) / others if named and others else 1.0
    return {x: named.get(x, each) for x in children}


def share_budget(budget: float, weights: Mapping, room: Mapping) -> dict:
    """Split ``budget`` by weight, giving no child more than its room; shortages go to the others."""
    given = dict.fromkeys(room, 0.0)
    open_children = [x for x in room if weights[x] > 0 and room[x] > 0]
    while open_children and budget > 1e-9:
        total = sum(weights[x] for x in open_children)
        full = [x for x in open_children if budget * weights[x] / total >= room[x]]
        if not full:
            return given | {x: budget * weights[x] / total for x in open_children}
        for x in full:
            given[x] = room[x]
            budget -= room[x]
        open_children = [x for x in open_children if x not in full]
    return given


def leaf_budgets(
    tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float, max_epochs: int
) -> dict[tuple, float]:
    """The tokens each leaf may spend. ``weights`` names nodes by their path (see ``child_weights``).

    >>> leaf_budgets({("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 90}, {}, 100, 1)
    {('a', 'x'): 10, ('a', 'y'): 40.0, ('b', 'z'): 50.0}
    """
    room, levels = {leaf: count * max_epochs for leaf, count in tokens.items()}, []
    while () not in room and room:
        siblings: dict[tuple, dict[tuple, float]] = {}
        for node, own in room.items():
            siblings.setdefault(node[:-1], {})[node] = own
        levels.append({node: (child_weights(own, weights), own) for node, own in siblings.items()})
        # Children without weight are no room: their parent could not spend anything there.
        room = {node: sum(own[x] for x in own if shares[x] > 0) for node, (shares, own) in levels[-1].items()}
    given = {(): budget}
    for level in reversed(levels):
        given = {x: y for node, (shares, own) in level.items() for x, y in share_budget(given[node], shares, own).items()}
    return given


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL and for texts without words."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _hashable(docs: DataFrame, column: str) -> Column:
    """The column as it is, or as JSON where it holds maps, which have no hash."""
    value = F.col(f"`{column}`")
    return F.to_json(F.struct(value)) if "map<" in docs.schema[column].dataType.simpleString() else value


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    text_column: str = "text",
    epoch_column: str = "epoch",
) -> DataFrame:
    """Select documents, repeated by epoch, so that tokens follow the tree's target weights.

    ``levels`` names the tree's levels from the root down and how to read each from a row;
    NULL is a value like any other. ``budget`` is in words and defaults to all there are.
    Returns the columns of ``docs`` and ``epoch_column`` (from 0; it replaces a column of that
    name). A leaf overshoots its budget by less than one document. Texts without words cost
    nothing: they stay with every epoch that their leaf uses. An empty table stays empty.

    One row for each leaf reaches the driver. The partial epoch is cut by slices of its seeded
    order, so no task sorts a whole leaf.
    """
    names = [f"level{x}" for x in range(len(levels))]
    rows = docs.select(
        F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("row"),
        *(level.cast("string").alias(name) for name, level in zip(names, levels.values(), strict=True)),
        word_count(F.col(text_column)).alias("tokens"),
        F.xxhash64(*(_hashable(docs, x) for x in docs.columns)).alias("row_key"),
    )
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("size")).collect()
    tokens = {tuple(x[name] for name in names): x["tokens"] for x in leaves}
    sizes = {tuple(x[name] for name in names): x["size"] for x in leaves}
    given = leaf_budgets(tokens, weights, sum(tokens.values()) if budget is None else budget, max_epochs)
    plan = [
        (*leaf, int(given[leaf] // max(count, 1)), float(given[leaf] % max(count, 1)), -(-sizes[leaf] // SLICE_ROWS))
        for leaf, count in tokens.items()
    ]
    schema = ", ".join(f"{name} string" for name in names) + ", whole int, part double, slices long"
    plan = docs.sparkSession.createDataFrame(plan, schema)
    same = [F.col(f"d.{x}").eqNullSafe(F.col(f"p.{x}")) for x in names]
    # The plan has one row for each leaf, and the driver has just held it.
    rows = rows.alias("d").join(F.broadcast(plan.alias("p")), same).select("d.*", "whole", "part", "slices")

    order = F.xxhash64("row_key", F.lit(seed), "whole")
    rows = rows.withColumn("order", order).withColumn("slice", F.pmod(F.shiftrightunsigned("order", 20), F.col("slices")))
    leaf_slice = [*names, "slice"]
    filled = rows.where("part > 0").groupBy(*leaf_slice, "part").agg(F.sum("tokens").alias("held"))
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    filled = filled.where((F.col("before") < F.col("part")) & (F.col("before") + F.col("held") >= F.col("part")))
    # One row for each leaf: the slice in which its budget runs out.
    last = F.broadcast(filled.groupBy(*names).agg(F.min("slice").alias("last"), F.min("before").alias("before")))

    whole = rows.where("whole > 0").withColumn(epoch_column, F.explode(F.sequence(F.lit(0), F.col("whole") - 1)))
    same = [F.col(f"d.{x}").eqNullSafe(F.col(f"l.{x}")) for x in names]
    some = rows.where("part > 0").alias("d").join(last.alias("l"), same).select("d.*", "before", "last")
    inside = some.where(F.col("slice") < F.col("last"))
    cut = some.where(F.col("slice") == F.col("last"))
    up_to = Window.partitionBy(*names).orderBy("order", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(up_to), F.lit(0)))
    some = inside.unionByName(cut.where(F.col("before") < F.col("part"))).withColumn(epoch_column, F.col("whole"))
    kept = [f"row.`{x}`" for x in docs.columns if x.lower() != epoch_column.lower()]
    return whole.select(*kept, epoch_column).unionByName(some.select(*kept, epoch_column))
