"""License notices in texts: stated phrases, and text blocks that contain most of a known notice.

The second part is an exact set-similarity join between blocks of all documents
and the notices. Blocks are the lines and, as notices are often wrapped, all runs
of words as long as the notice, with room for words put in between, whatever line
breaks they hold. A block matches a notice if it holds at least the share
`CONTAINED` of the notice's distinct words. Words are ordered by the
number of lines that hold them, counted over all documents, rarest first. A
matching block then has to hold one of the few rarest words of the notice, its
prefix; blocks that hold none are never compared. What is left after the place
of that word in a line, and the line's length, must still reach the share, or the
pair is dropped before the sets are compared; so must all words close enough to
it to share a run. No matching pair is lost.

Some notices differ in a word or two, less than a match allows. Those have marks,
one of which must stand in the block too.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.llm.frames import SLICE_BYTES, slices

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of license notices as they stand in source files and pages, and their labels.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache": "licensed under the apache license version 2 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

#: Words that tell a notice from others much like it: one entry of its marks has to stand in the block.
MARKS = {
    "gpl": ("gnu general", "the general", "gpl"),
    "lgpl": ("lesser general", "library general", "lgpl"),
    "cc-by-nc": ("nc",),
    "cc-by-sa": ("sa",),
}

CONTAINED = 0.8

#: Capitals to small letters, and what is neither a word character nor a line feed to a space.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b == 0x0A or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def fold(text: str) -> bytes:
    """The text's words in small letters, between white space."""
    return text.encode().translate(FOLD)


def find_phrases(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Every place, as the number of its first word, where a phrase's words stand one after another."""
    text = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        at = text.find(sought)
        counted, before = 0, 0
        while at >= 0:
            counted += text.count(b" ", before, at)
            before = at
            places.append((counted, label))
            at = text.find(sought, at + 1)
    return places


def word_lines(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """For each word of the notices, the lines of all documents that hold it: word, lines."""
    sought = frozenset(w.encode() for text in notices.values() for w in text.split())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                for line in fold(text or "").split(b"\n"):
                    counts.update(sought.intersection(line.split()))
        yield pa.record_batch(
            [pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "lines"]
        )

    return docs.select("text").mapInArrow(count, "word string, lines long").groupBy("word").agg(F.sum("lines").alias("lines"))


class Notices:
    """The notices' words in global order, indexed by their prefixes."""

    def __init__(self, notices: dict[str, str], lines: dict[str, int], contained: float, marks: dict[str, tuple[str, ...]]):
        self.marks = {label: [f" {m} ".encode() for m in own] for label, own in marks.items()}
        every = {w for text in notices.values() for w in text.split()}
        ranked = sorted(every, key=lambda w: (lines.get(w, 0), w))
        self.rank = {w.encode(): k for k, w in enumerate(ranked)}
        self.prefixes: dict[int, list[tuple[str, int]]] = {}
        self.sets: dict[str, list[int]] = {}
        self.least: dict[str, int] = {}
        self.spans: dict[str, int] = {}
        for label, text in notices.items():
            words = sorted(self.rank[w.encode()] for w in set(text.split()))
            self.sets[label], self.least[label] = words, math.ceil(contained * len(words) - 1e-9)
            self.spans[label] = int(len(text.split()) / contained + 1e-9)
            for place, word in enumerate(words[: len(words) - self.least[label] + 1]):
                self.prefixes.setdefault(word, []).append((label, place))

    def marked(self, label: str, block: list[bytes]) -> bool:
        """Whether a block holds a mark of the notice, if that has any."""
        if label not in self.marks:
            return True
        text = b" " + b" ".join(block) + b" "
        return any(mark in text for mark in self.marks[label])

    def match(self, line: list[bytes]) -> dict[str, float]:
        """The notices that a line's words contain, and the share contained."""
        words = sorted({self.rank[w] for w in line if w in self.rank})
        found: dict[str, float] = {}
        for at, word in enumerate(words):
            for label, place in self.prefixes.get(word, ()):
                own = self.sets[label]
                most = min(at, place) + min(len(words) - at, len(own) - place)
                if label in found or len(words) < self.least[label] or most < self.least[label]:
                    continue
                shared = len(set(own).intersection(words))
                if shared >= self.least[label] and self.marked(label, line):
                    found[label] = shared / len(own)
        return found

    def match_runs(self, text: list[bytes]) -> dict[str, float]:
        """The notices that runs of a text's words contain, and the largest share contained."""
        known = [(at, self.rank[w]) for at, w in enumerate(text) if w in self.rank]
        places, words = [at for at, _ in known], [word for _, word in known]
        found: dict[str, float] = {}
        begun: dict[str, int] = {}
        for at, word in known:
            for label, _ in self.prefixes.get(word, ()):
                own, span, least = self.sets[label], self.spans[label], self.least[label]
                # Runs that begin further ahead were compared at the prefix word before this one.
                low = bisect_left(places, max(at - span + 1, begun.get(label, 0)))
                begun[label] = at + 1
                if len(set(own).intersection(words[low : bisect_left(places, at + span)])) < least:
                    continue
                for first in range(low, bisect_right(places, at)):
                    shared = len(set(own).intersection(words[first : bisect_left(places, places[first] + span)]))
                    share = shared / len(own)
                    if shared >= least and share > found.get(label, 0.0) and self.marked(label, text[places[first] : places[first] + span]):
                        found[label] = share
        return found


def scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    contained: float = CONTAINED,
    marks: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """For each row: doc_id, n_words, places (phrase labels with their first words), matches (notice labels with shares).

    Null counts as empty. Phrases, notices and marks are given in small letters with single spaces.
    """
    counted = word_lines(docs, notices).collect()  # at most one row for each word of the notices
    index = Notices(notices, {r["word"]: r["lines"] for r in counted}, contained, marks or {})
    names = ["doc_id", "n_words", "places", "matches"]
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    match = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            counts, places, matches = [], [], []
            for text in batch.column("text").to_pylist():
                folded = fold(text or "")
                words = folded.split()
                counts.append(len(words))
                places.append([{"word": w, "label": label} for w, label in find_phrases(words, phrases)])
                best = index.match_runs(words) if b"\n" in folded else {}
                for line in folded.split(b"\n"):
                    for label, share in index.match(line.split()).items():
                        best[label] = max(share, best.get(label, 0.0))
                matches.append([{"label": label, "share": share} for label, share in best.items()])
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, place), pa.array(matches, match)]
            yield pa.record_batch(columns, names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<word: long, label: string>>, matches array<struct<label: string, share: double>>"
    )


def report(docs: DataFrame) -> DataFrame:
    """Labels of each document, from phrases alone and with the notices' added."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = scan(docs, marks=MARKS)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "matches.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.share"), F.lit(0.0))).alias("score"),
    )
