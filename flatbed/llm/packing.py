"""Packing of documents into training sequences of a fixed number of tokens.

`cut_documents` encodes each document, ends it with a separator and cuts those
longer than a sequence into whole sequences, with what is left over as the
first piece. `pack_pieces` then places the pieces by the sum-of-squares rule:
each goes where the squared numbers of unfinished sequences with equal free
space add up to the least, which keeps free spaces of all sizes in supply. It
meets the pieces from the longest to the shortest, and starts a sequence only
for a piece that fits nowhere else.

Placing needs only lengths, so no token travels for it. Groups of at most
`GROUP` pieces are packed apart from each other; each leaves a few unfinished
sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.encoders import Tokenizer
from flatbed.llm.frames import map_slices, saved

#: Pieces packed in one task.
GROUP = 250_000


def cut_documents(docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length, ids.

    `ids` holds the tokens as little-endian unsigned 32-bit integers. A null or
    empty text is the separator alone. Rows that repeat an id are cut like any
    other; a null id stays null.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = tokenizer.encoder()
        end = np.array([separator], "<u4").tobytes()
        keys, pieces, starts, lengths, ids = [], [], [], [], []
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            tokens = encoder.packed(text or "") + end
            count = len(tokens) // 4
            begin = 0
            for piece, stop in enumerate(range(count % capacity or capacity, count + 1, capacity)):
                keys.append(key)
                pieces.append(piece)
                starts.append(begin)
                lengths.append(stop - begin)
                ids.append(tokens[4 * begin : 4 * stop])
                begin = stop
        return pa.record_batch(
            [pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"],
        )

    return map_slices(
        docs.select("doc_id", "text"), "text", cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def sum_of_squares(lengths: Iterable[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its place there."""
    lengths = list(lengths)
    free = np.zeros(capacity + 1, np.int64)
    unfinished: list[list[int]] = [[] for _ in free]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    never = np.int64(1) << 40
    for k, length in enumerate(lengths):
        space = capacity
        if length < capacity:
            # By how much the sum grows if the piece goes to a sequence with `length + i` free.
            here = free[length:capacity]
            grows = np.where(here > 0, 2 * (free[: capacity - length] - here) + 2, never)
            grows[0] -= here[0] > 0
            best = int(grows.argmin())
            if here[best] > 0:
                space = length + best
        if space == capacity:
            at = opened
            opened += 1
        else:
            at = unfinished[space].pop()
            free[space] -= 1
        sequence[k], offset[k] = at, capacity - space
        if space > length:
            unfinished[space - length].append(at)
            free[space - length] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with `sequence_id` and `offset`, their place in a sequence.

    Pieces need `doc_id`, `piece` and `length`; other columns stay. Each
    sequence is filled from 0 without gaps.
    """
    pieces = saved(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    extra = [pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64())]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table["length"].to_pylist(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        for field, values in zip(extra, (sequence, offset), strict=True):
            table = table.append_column(field, pa.array(values))
        yield from table.to_batches()

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return pieces.repartition(groups).mapInArrow(place, schema)
