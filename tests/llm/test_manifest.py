"""The Merkle manifest against one built in memory, level by level."""

from __future__ import annotations

import os

import plain
import pyarrow.parquet as pq
import pytest

from flatbed.llm import jobs

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def found(spark, folder):
    return sorted((r.doc_id or 0, *r[1:]) for r in jobs.dataset_manifest(spark, folder).collect())


def test_manifest(spark, documents):
    _, folder = documents
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=COLUMNS)
    want = plain.manifest(list(zip(*(c.to_pylist() for c in table.columns), strict=True)))
    assert found(spark, folder) == want
    assert {True, False} == {row[-1] for row in want}


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [256, 257, 2], [4097] + [1] * 20, []])
def test_trees_of_any_size(spark, tmp_path, sizes):
    """Made-up rows: sources of given sizes, the first one null; some ids are null or repeat."""
    rows = [
        (k if k % 50 else None, f"Text {k // 2}", f"é{s}" if s else None, None if k % 3 else "en", k, "extra")
        for s, size in enumerate(sizes)
        for k in range(size)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, root string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    want = plain.manifest([(r[0], r[2], r[3], r[4], r[1]) for r in rows]) if rows else []
    assert found(spark, str(tmp_path)) == want
