"""Exact copies, near copies and repeated passages against text-by-text versions."""

from __future__ import annotations

import hashlib

import corpus_pipeline
import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flatbed.llm import exact_copies, jobs, near_copies, repeats
from flatbed.llm.words import split_words


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def check_owners(found, docs):
    groups = {}
    for key, text in docs:
        groups.setdefault(text or "", []).append(key)
    want = {
        key: (max(groups[text or ""]), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for key, text in docs
    }
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_exact_copies(spark, documents):
    docs, folder = documents
    check_owners(jobs.exact_copy_owners(spark, folder).collect(), docs)


def test_exact_copies_of_odd_rows(odd_docs):
    check_owners(exact_copies.report(odd_docs.withColumn("keep_id", odd_docs.source)).collect(), pairs(odd_docs))


def test_exact_copies_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (4, "c"), (4, "c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies.report(rows).collect())
    assert found == [(0, 0, 1, True), (0, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True), (4, 4, 2, True)]


def test_trie_gives_up_subtrees_without_losing_copies():
    keys = [bytes([97 + k % 5]) * (1 + k % 17) + b"tail" for k in range(400)]
    trie, found = exact_copies.Trie(most=60), {}
    left = [row for k, key in enumerate(keys) for row in trie.insert(key, k, 1, 1)]
    assert left
    for key, owner, copies, _ in [*left, *trie.root.terminals()]:
        before = found.get(key, (0, 0))
        found[key] = max(before[0], owner), before[1] + copies
    assert found == {key: (max(k for k, x in enumerate(keys) if x == key), keys.count(key)) for key in keys}


def test_trie_over_sorted_texts_keeps_one_path():
    keys = sorted(b"".join(bytes([97 + (k >> s) % 3]) for s in range(k % 9)) for k in range(500))
    trie, found, most = exact_copies.Trie(most=1 << 62), [], 0
    for k, key in enumerate(keys):
        found += trie.finish(key)
        found += trie.insert(key, k, 1, 1)
        most = max(most, sum(1 for _ in trie.root.terminals()))
    found += trie.root.terminals()
    assert most <= 10
    assert sorted(found) == [(key, max(k for k, x in enumerate(keys) if x == key), keys.count(key), 1) for key in sorted(set(keys))]


def test_near_copies(spark, documents):
    docs, folder = documents
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_copy_groups(spark, folder).collect()}
    assert found == plain.near_groups(docs, 3, 85)


@pytest.mark.parametrize("parts", [2_000, 3])
def test_near_copies_of_odd_rows(odd_docs, monkeypatch, parts):
    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", parts)
    found = near_copies.near_copies(odd_docs.withColumn("component", odd_docs.source), 5, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_groups(pairs(odd_docs), 5, 80)


def test_families_in_parts_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_DOCUMENTS", 7)
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(base[: 3 * k] + [f"new{k}"] + base[3 * k + 1 :])) for k in range(40)]
    rows += [(100 + k, " ".join(base[4 * k :])) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.near_copies(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_groups(rows, 3, 85)


def test_repeats(spark, documents):
    docs, folder = documents
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()}
    assert found == plain.cut_repeats(docs, 13)


@pytest.mark.parametrize("window", [1, 2, 13, 50])
def test_repeats_of_odd_rows(odd_docs, monkeypatch, window):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 10_000)
    want = plain.cut_repeats(pairs(odd_docs), window)
    for r in repeats.repeats(odd_docs.withColumn("doc", odd_docs.source), window).collect():
        left = hashlib.sha256(" ".join(plain.WORD.findall(r.text)).encode()).hexdigest()
        assert (r.repeats.n_words, r.repeats.n_removed, left) == want[r.doc_id]


def test_words_with_similar_hashes_stay(spark):
    words = [f"w{k}" for k in range(400_000)]
    high = split_words(pa.array(words)).runs(1)[1] >> np.uint64(32)
    order = np.argsort(high)
    alike = np.flatnonzero(high[order][1:] == high[order][:-1])
    assert len(alike)
    rows = [(2 * n + k, words[order[at + k]]) for n, at in enumerate(alike) for k in (0, 1)]
    found = repeats.repeats(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()
    assert {r.doc_id: (r.text, r.repeats.n_removed) for r in found} == {key: (word, 0) for key, word in rows}


def test_rows_without_ids_are_documents_of_their_own(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, first), (2, second), (None, first + " end"), (None, second + " end"), (None, third), (None, third + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_copies.near_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 1), (0, 2), (1, 1), (2, 2)]
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in near_copies.keep_first(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, first), (2, second), (None, third)]
    left = repeats.repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.repeats.n_removed) for r in left) == [(0, 0), (0, 60), (0, 60), (0, 60), (1, 0), (2, 0)]


def test_covers_hold_every_difference():
    for period, cover in repeats.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_no_documents(no_docs):
    assert exact_copies.report(no_docs).collect() == []
    assert near_copies.near_copies(no_docs).collect() == []
    assert repeats.repeats(no_docs).collect() == []


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a", 5), (1, "a", 6), (1, "b", 7), (None, "c", 8), (None, "c", 9), (0, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra long").repartition(3)
    kept = exact_copies.keep_owners(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "c"), (1, "a"), (1, "b")]


def test_stages_keep_columns_of_any_name(spark, odd_docs):
    names = ["kept", "measured", "usual_chars", "text_sha256", "keep_id", "repeats", "digest", "row", "others", "band", "doc", "a b.c"]
    for name in names:
        odd_docs = odd_docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, odd_docs, "")
        assert left.columns == odd_docs.columns
        rows = left.collect()
        assert 0 < len(rows) < odd_docs.count()
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
