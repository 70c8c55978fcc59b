"""Connected components of a graph given as memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.session import store


def connect(members: DataFrame) -> DataFrame:
    """Components of nodes that share groups, directly or through others.

    ``members`` has ``node`` and ``group`` (both bigint).  Returns ``node`` and
    ``component``, the smallest node reachable.  In each round every group
    takes its members' smallest label and every node its groups' smallest.
    From the third round on, nodes also take the label of the node that their
    label names, so that long chains shorten fast.  All steps are minimums that
    combine before the shuffle; a group of any size costs one row for each of
    its members.
    """
    members = store(members.select("node", "group").distinct().withColumn("component", F.col("node")), "members")
    turn = 0
    while True:
        least = members.groupBy("group").agg(F.min("component").alias("least"))
        near = members.join(least, "group").groupBy("node").agg(F.min("least").alias("near"))
        if turn >= 2:
            named = near.select(F.col("node").alias("near"), F.col("near").alias("far"))
            near = near.join(named, "near").select("node", F.least("near", "far").alias("near"))
        moved = store(members.join(near, "node").withColumn("moved", F.col("near") != F.col("component")), "members")
        members = moved.select("node", "group", F.col("near").alias("component"))
        turn += 1
        if not moved.where("moved").limit(1).count():
            return members.select("node", "component").distinct()
