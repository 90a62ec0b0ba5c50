"""Merkle manifest of a dataset: one digest for all rows, and for each row a witness that it is among them.

The rows of a group (a source) are the leaves of a tree in which every `FAN`
consecutive nodes have a parent; the roots of all groups are the leaves of one
more tree. A witness holds, level by level, what stands beside the path from a
leaf to the root, so whoever knows the root can check a row without the others.

Trees grow by appending. Each open subtree keeps the leaves below it with
partial witnesses; when its last sibling is complete, they are extended by one
level. Tasks append the nodes of aligned blocks, and the roots of the blocks are
appended in turn, so no task holds more than one block of a tree of any size.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed.llm.frames import saved
from flatbed.llm.places import placed

#: Children of a node, and levels that one task appends.
FAN = 16
LEVELS = 2
BLOCK = FAN**LEVELS

DIGEST_CHARS = 64
WITNESS = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length ahead of it, so that no two rows read alike."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests of a witness, level by level, from left to right."""
    levels = F.transform(witness, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(levels, ""), 256)


class Subtrees:
    """The open subtrees of a growing tree, with the partial witnesses of the leaves below them."""

    def __init__(self):
        self.open: list[list[tuple[str, list[list]]]] = []

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        """Add a complete node; `witnesses` are those of the leaves below it."""
        while len(self.open) <= level:
            self.open.append([])
        self.open[level].append((digest, witnesses))
        if len(self.open[level]) == FAN:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Give the open nodes of a level their parent, and extend every witness below by its siblings."""
        nodes, self.open[level] = self.open[level], []
        run = "".join(digest for digest, _ in nodes)
        for place, (_, witnesses) in enumerate(nodes):
            for witness in witnesses:
                witness.append((run, place * DIGEST_CHARS))
        self.append(sha256(run.encode()).hexdigest(), [w for _, below in nodes for w in below], level + 1)

    def close(self, levels: int) -> str:
        """The node above all leaves, `levels` above them."""
        for level in range(levels):
            if self.open[level]:
                self.complete(level)
        return self.open[levels][0][0]


def grow(digests: Iterable[str], size: int) -> tuple[str, list[list]]:
    """The root of one block of a tree with `size` leaves, and the witnesses inside the block."""
    levels = next(k for k in range(LEVELS + 1) if k == LEVELS or FAN**k >= size)
    subtrees, witnesses = Subtrees(), []
    for digest in digests:
        witnesses.append([])
        subtrees.append(digest, witnesses[-1:])
    return subtrees.close(levels), witnesses


def blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with the number of their aligned block."""
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, size, node), the roots of their blocks, those of their blocks, and so on up to the roots."""

    def close(key: tuple, table: pa.Table) -> pa.Table:
        tree, block, size = (k.as_py() for k in key)
        root, _ = grow(table.sort_by("place")["node"].to_pylist(), size)
        return pa.table({"tree": [tree], "place": [block], "size": [-(-size // BLOCK)], "node": [root]})

    found = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(found) == 1:
        dealt = blocks(found[-1].select("tree", "place", "size", "node")).groupBy("tree", "block", "size")
        found.append(saved(dealt.applyInArrow(close, "tree long, place long, size long, node string"), "tree-nodes"))
        largest = -(-largest // BLOCK)
    return found


def extend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes with their witnesses and the other columns of `above`, which has the same for their blocks' roots."""
    carried = [f for f in above.schema if f.name not in (*nodes.columns, "witness")]

    def attach(key: tuple, below: pa.Table, roots: pa.Table) -> pa.Table:
        below = below.sort_by("place")
        rest = [(level["before"], level["after"]) for level in roots["witness"][0].as_py()]
        before, after, ends = [], [], [0]
        for witness in grow(below["node"].to_pylist(), below["size"][0].as_py())[1]:
            levels = [(run[:at], run[at + DIGEST_CHARS :]) for run, at in witness] + rest
            before += [level[0] for level in levels]
            after += [level[1] for level in levels]
            ends.append(len(before))
        levels = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
        below = below.drop_columns("block")
        for field in carried:
            below = below.append_column(field.name, pa.array(roots[field.name].to_pylist() * below.num_rows, pa.string()))
        return below.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), levels))

    columns = [*nodes.schema, *carried]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + f", witness {WITNESS}"
    return blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(attach, schema)


def witnesses(docs: DataFrame, leaf: Column, **kept: Column) -> DataFrame:
    """One row for each row of `docs`: doc_id, leaf, the columns of `kept`, subroot, root, witness.

    `leaf` is the digest that stands for a row, `subroot` the root of its source.
    The leaves of a source stand in the order of doc_id, null first; rows that
    repeat an id follow the order of their digests. Sources follow the order of
    their bytes, null first. A lone leaf is its own root and has an empty witness.
    """
    own = {"doc_id": F.col("doc_id"), "leaf": leaf} | kept
    leaves = saved(docs.select("source", *[c.alias(name) for name, c in own.items()]), "leaves")
    leaves = placed(leaves, [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()], "source")
    trees = tiers(leaves.withColumn("node", F.col("leaf")))
    sources = placed(trees[-1].select(F.col("tree").alias("source_tree"), "node"), [F.col("source_tree").asc()])
    crown = tiers(sources)
    above = crown[-1].select("tree", "place", F.col("node").alias("root"), F.array().cast(WITNESS).alias("witness"))
    for nodes in reversed(crown[:-1]):
        above = extend(nodes, above)
    top = F.lit(0).cast("long").alias("place")
    above = above.select(F.col("source_tree").alias("tree"), top, F.col("node").alias("subroot"), "root", "witness")
    for nodes in reversed(trees[:-1]):
        above = extend(nodes, above)
    return above.select(*own, "subroot", "root", "witness")
