"""Connected components by alternating large-star and small-star steps on an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component).

    ``edges`` has two columns of longs. A component is named by its smallest node. Loops,
    repeated edges and edges with a NULL end add nothing. Every step keeps at most as many
    edges as before and is written under the shared checkpoint folder; the steps end when the
    edges form stars around the smallest nodes, after a number of steps that grows with the
    logarithm of the table.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    current = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    current = materialize(current.distinct(), "edges")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.join(least, "node").where(F.col("other") > F.col("node"))
        large = large.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("other").alias("node"), "least"))).alias("e")
        )
        small = small.select(F.col("e.node").alias("node"), F.col("e.least").alias("other"))
        current = materialize(small.where(F.col("node") != F.col("other")).distinct(), "edges")
        before, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
    roots = current.select(F.col("other").alias("node")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
