"""Resampling of documents towards a target: those drawn are spread over features like the texts of the target.

Features are runs of words, hashed into buckets by CRC-32. A bucket's gain is
the logarithm of how much more often the target has it than the documents. A
document's weight is the mean gain of its features, and a draw without
replacement by weight takes the highest sums of weight and noise that depends on
nothing but the seed and the document's id.

CRC-32 is linear over exclusive or: every byte adds a value that depends only on
the byte and on how many bytes follow it, and the length adds another. Both stand
in tables, so the checksums of all features of many texts are one look-up for
each byte and one `reduceat`. Longer features are cut into blocks whose values
are folded in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.frames import map_slices, saved
from flatbed.llm.places import placed
from flatbed.llm.words import text_bytes

#: Bytes that follow a byte at most within a block, plus one.
BLOCK = 128
#: Bytes looked up in one go; bounds the scratch memory.
SEGMENT = 1 << 20

ONES = np.uint32(0xFFFF_FFFF)
POLYNOMIAL = 0xEDB8_8320

#: ASCII capitals to small letters; what is neither a letter, a digit nor beyond ASCII to a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _byte_steps() -> np.ndarray:
    """What a byte becomes when the checksum moves past it."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(POLYNOMIAL), steps >> 1)
    return steps


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Values by bytes that follow and byte, and the start value after each length."""
    steps = _byte_steps()
    values, start = np.empty((BLOCK, 256), np.uint32), np.empty(BLOCK + 1, np.uint32)
    values[0], start[0] = steps, ONES
    for k in range(1, BLOCK):
        values[k] = (values[k - 1] >> 8) ^ steps[values[k - 1] & 0xFF]
    for k in range(BLOCK):
        start[k + 1] = (start[k] >> 8) ^ steps[start[k] & 0xFF]
    return values, start


VALUES, START = _tables()


@lru_cache
def _passing(doublings: int) -> np.ndarray:
    """What each of a checksum's four bytes becomes when BLOCK * 2**doublings bytes follow."""
    if not doublings:
        return VALUES[[BLOCK - 1, BLOCK - 2, BLOCK - 3, BLOCK - 4]]
    half = _passing(doublings - 1)
    return _pass(half, half)


def _pass(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][values & 0xFF] ^ table[1][values >> 8 & 0xFF] ^ table[2][values >> 16 & 0xFF] ^ table[3][values >> 24]


def _fold(values: np.ndarray) -> np.uint32:
    """One value from those of the blocks of a feature, all but the first of full length."""
    doublings = 0
    while len(values) > 1:
        if len(values) % 2:
            values = np.concatenate([np.zeros(1, np.uint32), values])
        values = _pass(values[::2], _passing(doublings)) ^ values[1::2]
        doublings += 1
    return values[0]


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the spans `start` to `end` of `data`, none of them empty; they may overlap."""
    if not len(start):
        return np.zeros(0, np.uint32)
    count = -(-(end - start) // BLOCK)
    last = np.cumsum(count)
    owner = np.repeat(np.arange(len(start)), count)
    stop = end[owner] - (last[owner] - 1 - np.arange(last[-1])) * BLOCK
    begin = np.maximum(start[owner], stop - BLOCK)
    values = _block_values(data, begin, stop)
    first = last - count
    values[first] ^= START[stop[first] - begin[first]]
    found = values[first]
    for k in np.flatnonzero(count > 1):
        found[k] = _fold(values[first[k] : last[k]])
    return found ^ ONES


def _block_values(data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    found, table = np.empty(len(begin), np.uint32), VALUES.ravel()
    step = SEGMENT // BLOCK
    for at in range(0, len(begin), step):
        ends = stop[at : at + step]
        lengths = ends - begin[at : at + step]
        bounds = np.cumsum(lengths)
        follow = np.repeat(bounds - 1, lengths) - np.arange(bounds[-1])
        place = np.repeat(ends - 1, lengths) - follow
        found[at : at + step] = np.bitwise_xor.reduceat(table[(follow << 8) + data[place]], bounds - lengths)
    return found


def word_runs(texts: pa.Array, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of 1 to `run` words, text by text; how many each text has, and its number of words."""
    # A space ahead of each text keeps words of two texts apart, and every word has one before it.
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    data, offsets = text_bytes(pc.binary_join_element_wise(empty, pc.fill_null(texts.cast(pa.large_string()), empty), space))
    data = FOLD[data]
    inside = data != 32
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    words = np.diff(np.searchsorted(start, offsets))
    inside[start - 1] = True
    data = data[inside]
    start = np.flatnonzero(data == 32) + 1
    end = np.append(start[1:] - 1, len(data))[: len(start)]
    text = np.repeat(np.arange(len(words)), words)
    owners, sums = [], []
    for length in range(1, run + 1):
        at = np.flatnonzero(text[: max(0, len(text) - length + 1)] == text[length - 1 :])
        owners.append(text[at])
        sums.append(checksums(data, start[at], end[at + length - 1]))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable") if run > 1 else slice(None)
    return np.concatenate(sums)[order], np.bincount(owners, minlength=len(words)), words


def features(docs: DataFrame, run: int, buckets: int, key: str = "doc_id") -> DataFrame:
    """The buckets of each text's features, as little-endian 32-bit integers: key, n_words, n_features, buckets.

    Null and empty texts have none. Rows that repeat a key are texts of their own.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums, counts, words = word_runs(batch.column("text"), run)
        data = (sums % np.uint32(buckets)).astype("<u4").tobytes()
        ends = np.append(0, np.cumsum(counts)) * 4
        found = pa.array([data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())
        return pa.record_batch([batch.column("key"), pa.array(words), pa.array(counts), found], names=["key", "n_words", "n_features", "buckets"])

    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    return map_slices(rows, "text", find, "key long, n_words long, n_features long, buckets binary")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column("buckets"):
                total += np.bincount(np.frombuffer(own.as_buffer(), "<u4"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most one row for each bucket
        total[bucket] = n
    return total


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier the target is to have each bucket, rounded down."""
    all_own, all_target = float(own.sum()) + len(own), float(target.sum()) + len(own)
    ratios = ((t + 1.0) * all_own / ((s + 1.0) * all_target) for s, t in zip(own.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """The mean gain of each row's features, rounded down, 0 without any: key, n_words, n_features, weight."""

    def mean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [int(gain[np.frombuffer(own.as_buffer(), "<u4")].sum()) for own in batch.column("buckets")]
            counts = batch.column("n_features").to_numpy()
            weights = np.array(totals, np.int64) // np.maximum(counts, 1)
            yield pa.record_batch([*batch.columns[:3], pa.array(weights)], names=["key", "n_words", "n_features", "weight"])

    return found.mapInArrow(mean, "key long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, run: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """One row for each row of `docs`: doc_id, n_words, n_features, weight, score, rank.

    Draws `percent` of the documents with at least `least_words` words; `rank`
    counts them from 1, null for the others. Ties go to the smaller doc_id, rows
    without one last. `target` needs only the column `text`. Both tables may be
    empty: without target texts, common features count as less wanted.
    """
    found = saved(features(docs, run, buckets), "features")
    wanted = features(target.select(F.lit(0).alias("doc_id"), "text"), run, buckets)
    weighed = weigh(found, gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets)))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / float(1 << 32))))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "scores")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = placed(scored, [able.desc(), F.col("score").desc(), F.col("key").asc_nulls_last()])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    return ranked.select(F.col("key").alias("doc_id"), "n_words", "n_features", "weight", "score", rank)
