"""The stages one after another."""

from __future__ import annotations

import os

import corpus_pipeline
import plain


def test_stages(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()


def test_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    placed = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in corpus_pipeline.documents(spark, folder).collect()}
    kept = {r.doc_id for r in placed}
    assert 0.5 * len(texts) < len(kept) < len(texts)
    assert all(plain.counts(texts[k])[0] >= 50 for k in kept)
