"""Passages that repeat across documents, cut from all but the first of them.

A window is a run of `window` words. A word goes if a window that covers it
also stands in a document with a smaller doc_id.

Hashing every window of a corpus would move more data than the texts have.
Instead, shorter runs are hashed, and only where their place, modulo a period,
belongs to a difference cover: a set of residues in which every residue is the
difference of two. Wherever two documents share a window, the cover makes sure
that one such anchor lies at the same place of it in both. Documents that
share an anchor are then extended: all their windows around it are hashed, and
the full 64 bits are compared, which decides what goes. Anchors only say where
to look, so they travel as fewer bits.

Hashes are dealt to buckets that hold about a million each, whatever the size
of the corpus, and travel as packed arrays. Each task first settles what its
own documents share, and sends one entry for a hash, not one for each document,
so that a passage in very many documents makes no bucket large.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatbed.llm.frames import keyed, map_slices, saved
from flatbed.llm.words import Words, mix, split_words

#: Difference covers by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

#: Text bytes for each bucket of hashes and for each group of documents.
BUCKET_BYTES = 16 << 20
GROUP_BYTES = 8 << 20

PACKED = "bucket long, docs binary, keys binary"


def period_of(window: int) -> int:
    """The longest period that leaves anchors of at least the period's length."""
    return max(p for p in COVERS if 2 * p - 1 <= max(window, 1))


def group_count(size: int) -> int:
    """An odd number of groups for texts of `size` bytes in all, without small factors."""
    count = size // GROUP_BYTES | 1
    while any(count % k == 0 and count > k for k in (3, 5, 7, 11, 13)):
        count += 2
    return count


class Meeting:
    """Deals hashes to buckets, finds those that several documents hold, and answers the documents.

    `first` decides whom the answer reaches: every document that holds a shared
    hash, or all but the smallest. `whole` compares all bits of a hash; without
    it, different hashes may now and then count as shared.
    """

    def __init__(self, size: int, groups: int, first: bool, whole: bool):
        self.bits = max(0, int(size // BUCKET_BYTES).bit_length())
        self.groups, self.first, self.whole = groups, first, whole

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """The bits of a hash that buckets tell apart: all, or 32 and more in a larger corpus."""
        return hashes if self.whole else hashes >> np.uint64(32 - self.bits)

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        """The bucket of each key: the highest bits of its hash."""
        return keys >> np.uint64(63 - self.bits) >> np.uint64(1) if self.whole else keys >> np.uint64(32)

    def send(self, hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch | None:
        """Entries for the buckets, and answers where documents of this task share a hash."""
        if not len(hashes):
            return None
        keys = self.keys(hashes)
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        told = self._told(keys, docs)
        least = np.r_[True, keys[1:] != keys[:-1]]
        entries = _pack(self.buckets(keys[least]), docs[least], keys[least], self.whole)
        return pa.concat_batches([entries, self._answer(docs[told], keys[told])])

    def _told(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whom to tell, among entries sorted by key and document."""
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        lengths = np.diff(np.r_[starts, len(keys)])
        later = docs > np.repeat(docs[starts], lengths)
        if not self.first:
            return later
        return np.repeat(np.logical_or.reduceat(later, starts), lengths)

    def _answer(self, docs: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return _pack(-1 - docs % self.groups, docs, keys, whole=True)

    def settle(self, table: pa.Table) -> pa.Table:
        """One bucket's entries; answers pass through."""
        entries = table["bucket"][0].as_py() >= 0
        keys, docs = _unpack(table, self.whole or not entries)
        if entries:
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            told = self._told(keys, docs)
            keys, docs = keys[told], docs[told]
        return pa.Table.from_batches([self._answer(docs, keys)])

    def answers(self, sent: DataFrame) -> DataFrame:
        """For groups of documents, which keys of theirs are shared: bucket is -1 less the group."""
        return sent.groupBy("bucket").applyInArrow(lambda table: self.settle(table), PACKED)


def _pack(buckets: np.ndarray, docs: np.ndarray, keys: np.ndarray, whole: bool) -> pa.RecordBatch:
    """One row for each bucket; entries in order of documents, which compresses best.

    Unless `whole`, the bucket's number is what its keys have above the lowest 32 bits, and only those are packed.
    """
    buckets = buckets.astype(np.int64)
    order = np.lexsort((docs, buckets))
    buckets, docs, keys = buckets[order], docs[order], keys[order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(buckets)] if len(buckets) else starts
    packed = keys.astype("<u8" if whole else "<u4")
    rows = [(int(buckets[a]), docs[a:b].tobytes(), packed[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    types = pa.int64(), pa.binary(), pa.binary()
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["bucket", "docs", "keys"])


def _unpack(table: pa.Table, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys and documents of rows that share a bucket, packed with the same `whole`."""
    docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
    data = b"".join(table["keys"].to_pylist())
    if whole:
        return np.frombuffer(data, "<u8"), docs
    return np.frombuffer(data, "<u4").astype(np.uint64) | np.uint64(table["bucket"][0].as_py()) << np.uint64(32), docs


def _held(keys: np.ndarray, docs: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which of the entries an answer names."""
    if not answers.num_rows:
        return np.zeros(len(keys), bool)
    told, owners = _unpack(answers, whole=True)
    name = lambda k, d: mix(k.astype(np.uint64) ^ mix(d.astype(np.uint64)))
    return np.isin(name(keys, docs), name(told, owners))


def _covered(at: np.ndarray, before: int, after: int, count: int) -> np.ndarray:
    """Marks for the places from `before` ahead of each place to `after` behind it."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, count), -1)
    return np.cumsum(change[:-1]) > 0


def repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """The rows of `docs` with `text` cut down to what is left of it, and a struct `repeats` of n_words and n_removed.

    Other columns stay as they are. What is left keeps its white space, with a line feed where words went; a
    text that loses nothing stays as it is. Null counts as empty. Rows of one
    doc_id count as one document; each row without one is a document after all others.
    """
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "repeats")]
    rows = keyed(docs)[0].select("doc", F.coalesce("row.text", F.lit("")).alias("text"), F.struct(*others).alias("row"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups, period = group_count(size), period_of(window)
    width = window - period + 1
    cover = np.isin(np.arange(period), COVERS[period])
    near, same = Meeting(size, groups, first=True, whole=False), Meeting(size, groups, first=False, whole=True)

    def anchors(words: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = words.runs(width)
        here = cover[(at - words.first[words.text[at]]) % period]
        at = at[here]
        return at, hashes[here], ids[words.text[at]]

    def send(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        _, hashes, owners = anchors(split_words(batch.column("text")), batch.column("doc").to_numpy())
        return near.send(hashes, owners)

    def extend(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids = texts["doc"].to_numpy()
        words = split_words(texts["text"])
        at, hashes, owners = anchors(words, ids)
        shared = at[_held(near.keys(hashes), owners, answers)]
        close = _covered(shared, period - 1, 0, len(words.text))
        at, hashes = words.runs(window)
        sent = same.send(hashes[close[at]], ids[words.text[at[close[at]]]])
        return pa.Table.from_batches([sent] if sent else [], _pack_schema())

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(texts["text"])
        at, hashes = words.runs(window)
        gone = at[_held(same.keys(hashes), texts["doc"].to_numpy()[words.text[at]], answers)]
        gone = _covered(gone, 0, window - 1, len(words.text))
        removed = np.bincount(words.text[gone], minlength=texts.num_rows)
        left = texts["text"].to_pylist()
        for row in np.flatnonzero(removed):
            left[row] = _left(words, int(words.first[row]), ~gone[words.first[row] : words.first[row + 1]])
        columns = [texts["row"], pa.array(np.diff(words.first)), pa.array(removed.astype(np.int64)), pa.array(left, pa.string())]
        return pa.table(columns, names=["row", "n_words", "n_removed", "text"])

    dealt = rows.withColumn("bucket", -1 - F.pmod("doc", F.lit(groups)))
    near_answers = near.answers(map_slices(rows.select("doc", "text"), "text", send, PACKED))
    windows = _with_answers(dealt.drop("row"), near_answers, extend, PACKED)
    same_answers = saved(same.answers(windows), "repeats")
    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").schema
    left = _with_answers(dealt, same_answers, cut, schema)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "repeats"]
    return left.select(*columns, F.struct("n_words", "n_removed").alias("repeats"))


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents without what earlier ones hold too, with the columns they came with, whatever their names.

    Those of which nothing is left go; `n_chars` follows the text.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    left = repeats(docs.select("doc_id", "text", others), window)
    left = left.where("repeats.n_removed = 0 or repeats.n_removed < repeats.n_words")
    columns = {c: F.col(f"others.`{c}`") for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        changed = F.when(F.col("repeats.n_removed") > 0, F.char_length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return left.select(*[column.alias(name) for name, column in columns.items()])


def _pack_schema() -> pa.Schema:
    return pa.schema([("bucket", pa.int64()), ("docs", pa.binary()), ("keys", pa.binary())])


def _with_answers(dealt: DataFrame, answers: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """`function` over each group of documents with the answers to it."""

    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        if texts.num_rows:
            return function(texts, told)
        return function(texts.slice(0, 0), told.slice(0, 0))

    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, schema)


def _left(words: Words, first: int, kept: np.ndarray) -> str:
    """The text of the words kept, run by run."""
    edges = np.flatnonzero(np.diff(np.r_[False, kept, False].astype(np.int8)))
    runs = [words.data[words.start[first + a] : words.end[first + b - 1]].tobytes() for a, b in edges.reshape(-1, 2)]
    return b"\n".join(runs).decode()
