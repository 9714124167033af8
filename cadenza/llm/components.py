"""Connected components of a link table, found by Spark without gathering the graph.

Alternating star contraction: a round first links each node's larger neighbours to its
smallest one, then each node's smaller neighbours, until every node points at the smallest
node of its component. Minima come from aggregations with partial results in each task, so a
node with very many links costs no single task more than the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import reliable_checkpoint


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, root)`` for each linked node that isn't the smallest of its component.

    Links are undirected pairs of longs; pairs with a null and loops say nothing. Nodes that
    are missing from the result are the smallest, or the only one, of their component.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    stars = reliable_checkpoint(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(a.isNotNull() & b.isNotNull() & (F.col("u") != F.col("v"))).distinct(), "stars")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (both.join(low, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").filter(F.col("v") != F.col("low"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        stars = reliable_checkpoint(small, "stars")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(stars: DataFrame) -> tuple:
    """A digest of the link set: equal digests mean that a round changed nothing."""
    return tuple(stars.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.pmod(F.hash("u", "v"), F.lit(1 << 30)))).first())


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as the pairs ``(a, b)``, one per value at most.

    Tasks call this on the links they found, so that what they hand on grows with the values
    and not with the pairs.
    """
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = place[: len(a)], place[len(a):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        while not np.array_equal(new, shorter := new[new]):
            new = shorter
        if np.array_equal(new, label):
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new
