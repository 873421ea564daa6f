"""Groups of linked values: what belongs together when links carry on from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import balanced_left_join
from tessera.sources.storage import materialize


def star_links(members: DataFrame, group: list[str], member: str) -> DataFrame:
    """Links (node, other) between each member of a group and the group's smallest one.

    ``members`` may repeat. A group of any size gives at most one link for each distinct member;
    groups with a NULL in their key link nothing.
    """
    members = members.select(*group, member).dropna().distinct()
    first = members.groupBy(*group).agg(F.min(member).alias("other"))
    links = balanced_left_join(members, first, group)
    return links.where(F.col(member) > F.col("other")).select(F.col(member).alias("node"), "other")


def linked_groups(links: DataFrame) -> DataFrame:
    """For every node that has a link, the smallest node it is linked with, directly or through
    others: (node, first). ``links`` holds pairs (node, other) of values of one type.

    Each step takes over the smallest value seen by a neighbour, then that value's own, so the
    number of steps grows with the logarithm of the longest chain. Steps are written under the
    shared checkpoint folder. A node with a large share of all links does not end in one task.
    """
    links = links.where("node <> other")
    both = links.unionAll(links.select("other", "node")).distinct()
    both = materialize(both.select("node", "other"), "links")
    first = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("first")), "groups")
    while True:
        seen = balanced_left_join(both, first.select(F.col("node").alias("other"), "first"), ["other"])
        nearest = seen.groupBy("node").agg(F.min("first").alias("_near"))
        # Both tables hold every node once.
        nearer = first.join(nearest, "node").select("node", F.least("first", "_near").alias("_near"), "first")
        jumps = first.select(F.col("node").alias("_near"), F.col("first").alias("_next"))
        moved = balanced_left_join(nearer, jumps, ["_near"])
        step = moved.select("node", F.col("_next").alias("first"), (F.col("_next") < F.col("first")).alias("moved"))
        first = materialize(step, "groups")
        if not first.where("moved").limit(1).count():
            return first.drop("moved")
        first = first.drop("moved")
