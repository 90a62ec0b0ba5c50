"""Which nodes of a graph hang together, by contracting it round after round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed.session import materialize


def _draw(node: Column, turn: int) -> Column:
    """A node's place in an order that is drawn anew each round."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("draw"), node.alias("node"))


def connected(edges: DataFrame) -> DataFrame:
    """For each node of the edges, one node that stands for all it hangs together with: node, part.

    ``edges`` has two columns of one orderable type.  In each round every node
    joins the neighbour drawn lowest, itself included, and the edges between the
    joined nodes go into the next round.  A constant share of the nodes is
    expected to go each time, also in long chains, so the rounds grow with the
    logarithm of the graph and all of them together move little more than the
    first.  Neighbours are folded to the lowest ahead of the shuffle.
    """
    a, b = edges.columns
    left = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).distinct(), "edges")
    rounds: list[DataFrame] = []
    while not rounds or not left.isEmpty():
        turn = len(rounds)
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min(_draw(F.col("b"), turn)).alias("low"))
        joined = materialize(lowest.select("node", F.least("low", _draw(F.col("node"), turn))["node"].alias("part")), "joined")
        rounds.append(joined)
        ends = [joined.select(F.col("node").alias(end), F.col("part").alias(f"{end}_part")) for end in ("a", "b")]
        between = left.join(ends[0], "a").join(ends[1], "b").where("a_part != b_part")
        left = materialize(between.select(F.least("a_part", "b_part").alias("a"), F.greatest("a_part", "b_part").alias("b")).distinct(), "edges")
    parts = rounds.pop()
    while rounds:
        last = parts.select(F.col("node").alias("part"), F.col("part").alias("last"))
        parts = rounds.pop().join(last, "part", "left").select("node", F.coalesce("last", "part").alias("part"))
    return parts
