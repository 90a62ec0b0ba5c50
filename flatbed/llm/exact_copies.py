"""Exact copies of documents, found by inserting whole texts into radix tries.

Texts are dealt out by length and content hash, so copies meet in one task.
Each task inserts the byte strings of all its texts into one compressed radix
trie whose terminal nodes keep the owner, the largest identifier, and the
number of copies. They come in the order of their bytes, so whatever stands
before the latest one is finished and leaves the trie. Before the shuffle every
task does the same with the texts as it reads them, so that a text with very many
copies travels once for each task, not once for each copy. Such a trie holds at
most `TRIE_BYTES` of text; beyond that its largest subtree leaves it, and the
trie behind the shuffle joins what belongs together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.frames import saved, slices

TRIE_BYTES = 64 << 20
OWNED = "text string, keep_id long, group_size long, own_rows long"

#: A text with the largest identifier of its rows, their number, and how many of them have that identifier.
Found = tuple[bytes, int | None, int, int]


def common_length(a: bytes, b: bytes) -> int:
    """Bytes that two strings share from their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class Node:
    """A node of the trie: the bytes that lead to it, its children by first byte, and what ends here."""

    __slots__ = ("label", "children", "owner", "copies", "own_rows")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies, self.own_rows = label, {}, None, 0, 0

    def add(self, owner: int | None, copies: int, own_rows: int) -> None:
        """Count copies that end here; a null identifier is smaller than any."""
        if not self.copies or owner != self.owner and (self.owner is None or owner is not None and owner > self.owner):
            self.owner, self.own_rows = owner, own_rows
        elif owner == self.owner:
            self.own_rows += own_rows
        self.copies += copies

    def terminals(self, before: bytes = b"") -> Iterator[Found]:
        """Every string stored below."""
        waiting = [(before, self)]
        while waiting:
            before, node = waiting.pop()
            path = before + node.label
            if node.copies:
                yield path, node.owner, node.copies, node.own_rows
            waiting += [(path, child) for child in node.children.values()]


class Trie:
    """A compressed radix trie of byte strings that gives up subtrees when it grows too large."""

    def __init__(self, most: int = TRIE_BYTES):
        self.root, self.most, self.held = Node(b""), most, {}

    def finish(self, key: bytes) -> Iterator[Found]:
        """What stands before a string, if no string before it comes any more."""
        node, at = self.root, 0
        while at < len(key):
            for first in [c for c in node.children if c < key[at]]:
                yield from node.children.pop(first).terminals(key[:at])
            child = node.children.get(key[at])
            if child is None or not key.startswith(child.label, at):
                if child is not None and key[at:] > child.label:
                    yield from node.children.pop(key[at]).terminals(key[:at])
                return
            node, at = child, at + len(child.label)

    def insert(self, key: bytes, owner: int | None, copies: int, own_rows: int) -> Iterator[Found]:
        """Add copies of a string; yields what has to leave for it."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held[key[0]] = self.held.get(key[0], 0) + len(key) - at
                at = len(key)
            elif key.startswith(child.label, at):
                at += len(child.label)
            else:
                shared = common_length(child.label, key[at : at + len(child.label)])
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
                at += shared
            node = child
        node.add(owner, copies, own_rows)
        while sum(self.held.values()) > self.most:
            first = max(self.held, key=self.held.get)
            del self.held[first]
            yield from self.root.children.pop(first).terminals()


def _rows(found: Iterable[Found]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in found:
        held.append(row)
        size += len(row[0])
        if size > 4 << 20 or len(held) > 10_000:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[Found]) -> pa.RecordBatch:
    texts, *numbers = zip(*rows, strict=True)
    columns = [pa.array(texts, pa.binary()).cast(pa.string()), *(pa.array(n, pa.int64()) for n in numbers)]
    return pa.record_batch(columns, names=["text", "keep_id", "group_size", "own_rows"])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[Found]:
    for batch in slices(batches, "text"):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        yield from zip(texts, *(batch.column(n).to_pylist() for n in ("keep_id", "group_size", "own_rows")), strict=True)


def _before(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def run():
        trie = Trie()
        for row in _read(batches):
            yield from trie.insert(*row)
        yield from trie.root.terminals()

    yield from _rows(run())


def _behind(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same over texts in the order of their bytes, which leave as soon as they are finished."""

    def run():
        trie = Trie(most=1 << 62)
        for row in _read(batches):
            yield from trie.finish(row[0])
            yield from trie.insert(*row)
        yield from trie.root.terminals()

    for batch in _rows(run()):
        digests = [hashlib.sha256(t).hexdigest() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.record_batch([pa.array(digests), *batch.columns[1:]], names=["text_sha256", *batch.schema.names[1:]])


def owners(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: text_sha256, keep_id, group_size, own_rows.

    Null counts as the empty text. `keep_id` is the largest doc_id of the
    text's rows, null if none has one; `own_rows` of them have it.
    """
    one = F.lit(1).cast("long")
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("keep_id"), one.alias("group_size"), one.alias("own_rows"))
    dealt = rows.mapInArrow(_before, OWNED).repartition(F.octet_length("text"), F.xxhash64("text")).sortWithinPartitions("text")
    return dealt.mapInArrow(_behind, OWNED.replace("text", "text_sha256"))


def report(docs: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Rows that repeat both text and doc_id are each marked like their original;
    a row without doc_id is kept only if no copy has one.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select("doc_id", digest.alias("text_sha256"))
    return rows.join(owners(docs).drop("own_rows"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_owners(docs: DataFrame) -> DataFrame:
    """The documents that own their text, with the columns they came with, whatever their names.

    Of rows that repeat both doc_id and text, one stays.
    """
    kept = saved(owners(docs).drop("group_size"), "owners")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select(digest.alias("digest"), F.col("doc_id").cast("long").alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("digest").eqNullSafe(F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id"))
    single = rows.join(kept.where("own_rows = 1"), same, "left_semi")
    repeated = rows.join(kept.where("own_rows > 1"), same, "left_semi").groupBy("digest").agg(F.first("row").alias("row"))
    return single.select("row.*").union(repeated.select("row.*"))
