"""Byte-level BPE encoding in linear time, and decoding.

Merging pairs step by step costs time that grows faster than the text. The
encoder here finds the same tokens from left to right instead. An automaton
over the vocabulary, which sees each byte as the Latin-1 character of the same
number, gives the longest token at a place. A token may follow another only if
merging would never have joined them across their border; which pairs may is
worked out from the merge tree once and remembered. If no token fits, the last
one is taken back and a shorter one tried, and a place that failed once is
never tried again.

Texts are split as the vocabulary prescribes; words met before are looked up.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flatbed.llm.encoders import SPLIT, Tokenizer, read_ranks
from flatbed.llm.frames import map_slices

#: Words, parts of words, and pairs of tokens, that a worker remembers.
REMEMBERED = 300_000
PAIRS = 500_000


#: A space after which more white space, or nothing, follows.
OPEN_SPACE = regex.compile(r" (?:\s|\Z)")


class Remembered(dict):
    """Ids of strings met before; emptied when full, which costs time only."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(text) <= 64:
            self[text] = ids
        return ids


class BytePairs:
    """Encoder and decoder for a table of token bytes and ranks that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.sizes = {i: len(t) for t, i in ranks.items()}
        self.longest = max(self.sizes.values())
        self.split = regex.compile(SPLIT)
        self.words = Remembered(lambda word: self._encode(" " + word))
        self.pieces = Remembered(lambda piece: array("I", self.merge(piece.encode())).tobytes())
        self.characters = {token.decode("latin-1"): i for token, i in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.characters.items():
            self.automaton.add_word(text, i)
        self.shorter = {i: self._longest(t.decode("latin-1"), len(t) - 1) for t, i in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        for token, i in sorted(ranks.items(), key=lambda x: x[1]):
            self._add(token, i)

    def _longest(self, text: str, most: int) -> int | None:
        """The longest token that `text` starts with, of at most `most` characters."""
        text = text[:most]
        found = self.automaton.longest_prefix(text)
        while found:
            token = self.characters.get(text[:found])
            if token is not None:
                return token
            found -= 1
        return None

    def _add(self, token: bytes, i: int) -> None:
        """Find the two tokens whose merge gives this one."""
        left = self.shorter[i]
        while left is not None:
            right = self.ranks.get(token[len(self.tokens[left]) :])
            if right is not None and left < i and right < i and self._may_follow(left, right):
                self.halves[i] = left, right
                self.joined[left, right] = i
                return
            left = self.shorter[left]
        self.halves[i] = i, i

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Undoes the merges of both from the latest on; the border holds if at no
        time the tokens that touch there had an earlier merge than the next.
        """
        limit = 1 << 32
        while self.joined.get((left, right), limit) >= limit:
            leaves = self.halves[left][1] == left, self.halves[right][0] == right
            if all(leaves):
                return True
            if leaves[1] or left > right and not leaves[0]:
                limit, left = left, self.halves[left][1]
            else:
                limit, right = right + 1, self.halves[right][0]
        return False

    def may_follow(self, left: int, right: int) -> bool:
        """`_may_follow`, remembered."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self._may_follow(left, right)
        return known

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text = piece.decode("latin-1")
        longest, characters, sizes, fits = self.automaton.longest_prefix, self.characters, self.sizes, self.fits
        tokens: list[int] = []
        closed: set[int] = set()
        at, last, token, end = 0, None, None, len(text)
        while at < end:
            if token is None:
                ahead = text[at : at + self.longest] if at else text
                found = longest(ahead)
                while (token := characters.get(ahead[:found])) is None:
                    found -= 1
            # From here on, the longest token that may stand here, if any.
            while token is not None and (
                at + sizes[token] in closed
                or last is not None
                and not (fits[last, token] if (last, token) in fits else self.may_follow(last, token))
            ):
                token = self.shorter[token]
            if token is None:
                closed.add(at)
                token = tokens.pop()
                at -= sizes[token]
                last = tokens[-1] if tokens else None
            else:
                tokens.append(token)
                at += sizes[token]
                last, token = token, None
        return tokens

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        The text is always split before a space that stands alone between
        other characters, whatever lies around it. What lies between such
        spaces is encoded on its own, and remembered.
        """
        if OPEN_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.words.__getitem__, rest))

    def _encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of each id's bytes, and the bytes of all."""
        length = np.zeros(max(self.tokens) + 1, np.int64)
        for i, token in self.tokens.items():
            length[i] = len(token)
        data = b"".join(self.tokens.get(i, b"") for i in range(len(length)))
        return np.cumsum(length) - length, length, np.frombuffer(data, np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        start, length, data = self.table
        ids = np.frombuffer(ids, "<u4")
        sizes = length[ids]
        return data[np.repeat(start[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))].tobytes()


_READY: dict[str, BytePairs] = {}


def _byte_pairs(tokenizer: Tokenizer) -> BytePairs:
    if tokenizer.version not in _READY:
        _READY[tokenizer.version] = BytePairs(read_ranks(tokenizer.sent.value))
    return _READY[tokenizer.version]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """doc_id and `ids` of each row's whole text, as little-endian unsigned 32-bit integers; null counts as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = _byte_pairs(tokenizer)
        ids = [coder.encode(text or "") for text in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return map_slices(rows, "text", run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The rows of `encode` with `decoded`, the bytes of the text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = _byte_pairs(tokenizer)
        texts = [coder.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
        return pa.record_batch([*batch.select(["doc_id", "ids"]).columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return map_slices(encoded.select("doc_id", "ids"), "ids", run, "doc_id long, ids binary, decoded binary")
