"""Importance resampling against a version that works word by word."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import plain
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatbed.llm import importance, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, run):
    words = WORD.findall(plain.lower(text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def sample(docs, target, percent, run=1, buckets=10_000, seed=2024):
    """(doc_id, n_words, n_features, weight, score, rank) of each (doc_id, text)."""
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    own = Counter(bucket(f) for _, text in docs for f in runs(text, run)[1])
    wanted = Counter(bucket(f) for text in target for f in runs(text, run)[1])
    s, t = own.total() + buckets, wanted.total() + buckets
    rows = []
    for key, text in docs:
        words, features = runs(text, run)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(words), len(features), weight, weight + noise, None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("run", [1, 2, 3])
def test_checksums(odd_docs, run):
    texts = [r.text for r in odd_docs.collect()] + ["y" * n for n in (127, 128, 129, 255, 256, 257, 70_001)] + ["ß" * 5000 + " A1"]
    sums, counts, words = importance.word_runs(pa.array(texts), run)
    want = [[zlib.crc32(f.encode()) for f in runs(text, run)[1]] for text in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert words.tolist() == [len(runs(text, 1)[0]) for text in texts]
    at = 0
    for own in want:
        assert sorted(sums[at : at + len(own)].tolist()) == sorted(own)
        at += len(own)


def test_documents(spark, documents):
    docs, folder = documents
    target = pq.read_table(os.path.join(folder, "benchmark.parquet"))["text"].to_pylist()
    found = [tuple(r) for r in jobs.target_sample(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(((r[0], *r[2:]) for r in sample(docs, target, 10)), key=str)


def test_odd_rows(spark, odd_docs, no_docs):
    # Made up: repeated rows, and rows without an id.
    more = spark.createDataFrame([(None, "word " * 30), (5, "word " * 30), (5, "word " * 30)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "source").withColumnRenamed("source", "place").unionByName(more, allowMissingColumns=True)
    pairs = [(r.doc_id, r.text) for r in docs.collect()]
    target = spark.createDataFrame([("two words more",), (None,)], "text string")
    found = importance.resample(docs, target, 50, run=2, buckets=97, seed=1).collect()
    assert sorted(map(tuple, found), key=str) == sample(pairs, ["two words more", None], 50, 2, 97, 1)
    assert importance.resample(no_docs, target, 10).collect() == []
    assert importance.resample(docs, no_docs, 10).count() == len(pairs)
