"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: node, component.

    `edges` has two columns of one orderable type. Nodes that no edge joins to
    another have no row, nor has the smallest node of a component. Each round
    ties all neighbours of a node to the smallest of them, first those above
    the node, then those below; every component becomes a star around its
    smallest node after about as many rounds as its size has digits. No step
    brings a node's neighbours together in memory.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component")
    pairs, before = saved(pairs.distinct(), "components"), None
    while (now := _fingerprint(pairs)) != before:
        pairs, before = saved(_tie(_tie(pairs, above=True), above=False), "components"), now
    return pairs


def _fingerprint(pairs: DataFrame) -> tuple:
    value = F.xxhash64("node", "component").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(value)).first())


def _tie(pairs: DataFrame, above: bool) -> DataFrame:
    """For each node, its neighbours above (or below) it tied to the smallest of its neighbours and itself."""
    around = pairs.select(F.col("node").alias("at"), F.col("component").alias("other"))
    if above:
        around = around.union(pairs.select("component", "node"))
    least = around.groupBy("at").agg(F.min("other").alias("least"))
    tied = around.join(least, "at")
    if above:
        tied = tied.where("other > at").select(F.col("other").alias("node"), F.least("at", "least").alias("component"))
    else:
        own = least.select(F.col("at").alias("node"), F.col("least").alias("component"))
        tied = tied.select(F.col("other").alias("node"), F.col("least").alias("component")).union(own)
    return tied.where("node != component").distinct()
