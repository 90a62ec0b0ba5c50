"""Token counts, byte pairs, packing and quality rules against the tokenizers' own libraries."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from flatbed.llm import byte_pairs, jobs, licenses, packing, quality, token_counts
from flatbed.llm.encoders import SPLIT, Encoder, Tokenizer, read_ranks, vocabulary


def library(name):
    from tokenizers import Tokenizer as Library

    return Library.from_file(vocabulary(name))


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, odd_docs, tmp_path, name):
    tokenizer = Tokenizer(spark, vocabulary(name))
    if name.endswith(".model"):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_file=vocabulary(name)).encode
    else:
        own = lambda text, encode=library(name).encode: encode(text, add_special_tokens=False).ids
    cache = str(tmp_path / "cache")
    want = {key: (len(text.encode()), len(own(text))) for key, text in texts_of(odd_docs).items()}
    for _ in range(2):  # the second time from the cache
        found = token_counts.count_tokens(odd_docs, tokenizer, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == want
    stored = spark.read.parquet(cache)
    assert stored.count() == len(set(texts_of(odd_docs).values()))


def test_cache_is_kept_by_vocabulary(spark, odd_docs, tmp_path):
    cache = str(tmp_path / "cache")
    for name in ("byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"):
        token_counts.count_tokens(odd_docs, Tokenizer(spark, vocabulary(name)), cache).collect()
    assert spark.read.parquet(cache).select("vocabulary").distinct().count() == 2


def test_fast_encoder_equals_the_library():
    with open(vocabulary("byte_bpe_50k.json"), "rb") as file:
        encoder = Encoder(file.read(), ".json")
    own = library("byte_bpe_50k.json")
    draw = np.random.default_rng(5)
    letters = list("ab \n\t's'x1.,é　  ll") + ["<|endoftext|>", "漢", "\U0001f600"]
    for _ in range(20_000):
        text = "".join(draw.choice(letters, draw.integers(0, 9)))
        assert np.frombuffer(encoder.packed(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_pairs_equal_merging(name):
    import tiktoken

    with open(vocabulary(name), "rb") as file:
        ranks = read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder = byte_pairs.BytePairs(ranks)
    draw = np.random.default_rng(6)
    tokens = [t for t in ranks if len(t) < 9]
    for _ in range(10_000):
        text = b"".join(tokens[i] for i in draw.integers(0, len(tokens), draw.integers(1, 7))).decode("utf-8", "ignore")
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_byte_pairs_of_odd_rows(spark, odd_docs, no_docs):
    tokenizer = Tokenizer(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    found = byte_pairs.decode(byte_pairs.encode(odd_docs, tokenizer), tokenizer).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == texts_of(odd_docs)
    assert byte_pairs.decode(byte_pairs.encode(no_docs, tokenizer), tokenizer).collect() == []


def check_packing(rows, texts, capacity=2048):
    """Pieces make up their documents, sequences have no gaps, and few tokens of room are left."""
    own = library("byte_bpe_50k.json")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for key, pieces in by_doc.items():
        ids = np.array([*own.encode(texts[key], add_special_tokens=False).ids, 0], "<u4")
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.length == capacity for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    for places in by_sequence.values():
        places.sort()
        ends = np.cumsum([0, *(length for _, length in places)])
        assert [offset for offset, _ in places] == ends[:-1].tolist() and ends[-1] <= capacity
    return len(by_sequence), -(-sum(r.length for r in rows) // capacity)


def test_packing(spark, documents):
    docs, folder = documents
    used, least = check_packing(jobs.packed_sequences(spark, folder).collect(), {k: t or "" for k, t in docs})
    assert used <= 1.03 * least + 1


def test_packing_in_groups(spark, odd_docs, no_docs, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(packing, "GROUP", 10)
    tokenizer = Tokenizer(spark, vocabulary("byte_bpe_50k.json"))
    pieces = packing.cut_documents(odd_docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    check_packing(packing.pack_pieces(pieces).collect(), texts_of(odd_docs))
    assert packing.pack_pieces(packing.cut_documents(no_docs, tokenizer)).collect() == []


def test_quality_counts_and_verdicts(spark, documents):
    docs, folder = documents
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, folder).collect()}
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()
    for key, text in docs:
        r = found[key]
        want = plain.counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
        assert not (r.base_failed and r.kept)
    sound = [found[r.doc_id].kept for r in labels if r.quality == 1 and not found[r.doc_id].base_failed]
    junk = [found[r.doc_id].kept for r in labels if r.quality == 0]
    assert np.mean(sound) > 0.97 and np.mean(junk) < 0.1


def test_script_counts_all_letters():
    assert quality.script("read this first " * 40 + "потом всё остальное " * 80) == "CYRILLIC"
    assert quality.script("12 + 3") == quality.script("") == "NONE"


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    tokenizer = Tokenizer(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    for r in quality.report(odd_docs, tokenizer).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.counts(texts_of(odd_docs)[r.doc_id])
    assert quality.report(no_docs, tokenizer).collect() == []
    assert quality.keep_good(odd_docs, tokenizer).columns == odd_docs.columns


def test_license_phrases(spark, documents):
    docs, folder = documents
    texts = dict(docs)
    found = licenses.scan(jobs.documents(spark, folder)).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, sorted((p.word, p.label) for p in r.places)) == plain.phrase_places(texts[r.doc_id], licenses.PHRASES)


def test_license_notices_equal_comparing_all(odd_docs, no_docs):
    notices = licenses.NOTICES | {"made-up": "word1 word2 and1 and2 and3 and4 and5 zebra"}
    for contained in (0.5, 0.8, 1.0):
        for r in licenses.scan(odd_docs, notices=notices, contained=contained).collect():
            want = {}
            for line in (texts_of(odd_docs)[r.doc_id]).split("\n"):
                words = set(licenses.fold(line).decode().split())
                for label, text in notices.items():
                    share = len(words & set(text.split())) / len(set(text.split()))
                    if share >= contained:
                        want[label] = max(share, want.get(label, 0))
            assert {m.label: m.share for m in r.matches} == want
    assert licenses.report(no_docs).collect() == []


# Notices as source files wrap them, put together for this test.
WRAPPED = {
    "mit": """/* Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction */""",
    "bsd": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:""",
    "lgpl": """dnl This library is free software; you can redistribute it and/or
dnl modify it under the terms of the GNU Lesser General Public
dnl License as published by the Free Software Foundation""",
}


def test_license_notices_over_several_lines(spark):
    texts = [f"int x;\n\n{t}\nint y;" for t in WRAPPED.values()]
    texts += ["\n".join(texts), "\n".join(reversed(" ".join(texts).split())), "this\nis\n" * 50 + texts[0].replace(" ", " a ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row, label in zip(licenses.report(docs).orderBy("doc_id").collect(), WRAPPED, strict=False):
        assert label in row.labels.split(",")
    for contained in (0.5, 0.8):
        for row in licenses.scan(docs, contained=contained).collect():
            folded = licenses.fold(texts[row.doc_id]).decode()
            words, want = folded.split(), {}
            for label, notice in licenses.NOTICES.items():
                sought, span = set(notice.split()), int(len(notice.split()) / contained)
                blocks = [line.split() for line in folded.split("\n")] + [words[k : k + span] for k in range(len(words))]
                share = max(len(sought.intersection(b)) for b in blocks) / len(sought)
                if share >= contained:
                    want[label] = share
            assert {m.label: m.share for m in row.matches} == want


def test_license_notices_that_differ_in_a_word(spark):
    # Notices put together for this test.
    free = "This {} is free software; you can redistribute it and/or modify it under the terms of the {}".format
    texts = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under\nCC BY-SA 4.0.": "cc-by,cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc,cc-by-sa",
        free("program", "GNU General Public License"): "gpl",
        free("library", "GNU General\nPublic License"): "gpl",
        free("program", "GNU Lesser General Public License"): "lgpl",
        free("library", "GNU Lesser\nGeneral Public License"): "lgpl",
        free("library", "GNU Library General Public License"): "lgpl",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.labels for r in licenses.report(docs).orderBy("doc_id").collect()]
    assert found == list(texts.values())
