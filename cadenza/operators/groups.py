"""Groups of items that are connected through what they share, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import BroadcastLimit, join_bounded
from cadenza.session import reliable_checkpoint


def connected_groups(members: DataFrame, item: str, shared: str, limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """``(item, group_id)`` for items that share a value with another; ``group_id`` is the group's smallest item.

    ``members`` says which items have which values; NULLs connect nothing. Items never meet in pairs: each round
    passes the smallest item seen so far through every shared value, and then jumps to where that item points, so
    that the number of rounds grows with the logarithm of the longest chain.
    """
    rows = members.select(item, shared).dropna().distinct()
    several = rows.groupBy(shared).agg(F.min(item).alias("low"), F.max(item).alias("high")).filter("low <> high").select(shared)
    rows = reliable_checkpoint(join_bounded(rows, several, shared, "left_semi", limit), "groups")
    labels = rows.select(item, F.col(item).alias("group_id")).distinct()
    while True:
        lowest = rows.join(labels, item).groupBy(shared).agg(F.min("group_id").alias("group_id"))
        near = reliable_checkpoint(rows.join(lowest, shared).groupBy(item).agg(F.min("group_id").alias("group_id")), "groups")
        beyond = near.select(F.col(item).alias("group_id"), F.col("group_id").alias("next"))
        moved = reliable_checkpoint(near.join(beyond, "group_id").select(item, F.col("next").alias("group_id")), "groups")
        if moved.join(labels, [item, "group_id"], "left_anti").isEmpty():
            return moved
        labels = moved
