"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Texts are read straight from
an Arrow column's buffers, so no Python object is made per word. Each word gets
a 64-bit hash, and runs of words get hashes made from those of their words.
Hashes depend on nothing but the bytes: every executor computes the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII capitals to small letters, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Bytes hashed in one go; bounds the scratch memory whatever a batch holds.
SEGMENT = 1 << 20

_DRAW = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _DRAW.integers(0, 1 << 64, 256, dtype=np.uint64)
_LOW = 1 << 12
_BASE = 0x9E37_79B9_7F4A_7C17 & ~3 | 3


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FINE = _powers(_BASE, _LOW)
_COARSE = _powers(pow(_BASE, _LOW, 1 << 64), _LOW)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58_476D_1CE4_E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D0_49BB_1331_11EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """Words of a batch of texts, in order.

    `text` is the index of a word's text in the batch, `start` and `end` its
    byte positions in `data`, `hashes` its hash; `first` has, for each text and
    one past the last, the index of its first word.
    """

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of `length` words in one text."""
        count = len(self.text) - length + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:count] == self.text[length - 1 :])
        return at, run_hashes(self.hashes, length)[at]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive word hashes; the order of words counts."""
    count = len(hashes) - length + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(length if count > 0 else 0):
        total *= np.uint64(_BASE)
        total += hashes[k : k + count]
    return mix(total)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each text, with one more for the end; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of a text column; `lower` turns ASCII capitals to small letters first."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    edge[begins] = inside[begins]
    start = np.flatnonzero(edge)
    edge = inside
    edge[:-1] &= ~inside[1:] if len(inside) else edge[:-1]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    edge[ends] = ~SPACE[data[ends]]
    end = np.flatnonzero(edge) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, text, start, end, _hash_words(data, start, end), first)


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + SEGMENT, "right")))
        lengths = end[at:stop] - start[at:stop]
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        taken = _BYTE[data[place + np.repeat(start[at:stop], lengths)]]
        taken *= _FINE[place & (_LOW - 1)]
        if lengths.max() > _LOW:
            taken *= _COARSE[(place >> 12) & (_LOW - 1)]
        hashes[at:stop] = np.add.reduceat(taken, begins)
        hashes[at:stop] += lengths.astype(np.uint64)
        at = stop
    return mix(hashes)
