"""Quality rules: how a public vocabulary cuts a text, and plain counts.

Prose that a vocabulary knows gives several characters a token and a wide mix
of tokens. Capitals, strings of symbols, word lists and broken encodings give
few characters a token, tokens that are no whole characters, or the same
tokens over and over. What is usual differs between languages, so each measure
is held against the middle of its own language (the language column, or the
script of the text where that is null), measured over all documents.

Plain rules come first: texts of under 50 words, and texts of which over half
the words stand in repeated three-word windows, are rejected whatever the
vocabulary says.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatbed.llm.encoders import Tokenizer
from flatbed.llm.frames import map_slices, saved
from flatbed.llm.words import mix, split_words

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

LEAST_WORDS = 50
MOST_REPEATED = 50

#: Bands around the middle of a language: characters a token at least this
#: share of it, bits of token entropy at most this much below that of texts of
#: like length, and at most this much more of the tokens no whole characters.
LEAST_CHARS = 0.9
LESS_ENTROPY = 0.4
MORE_BROKEN = 0.1

MEASURES = ("n_tokens", "chars_per_token", "broken_share", "token_entropy")

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FERTILITY = "script string, n_tokens long, chars_per_token double, broken_share double, token_entropy double"


@lru_cache(1 << 16)
def _script(char: str) -> str:
    return unicodedata.name(char, "OTHER").split(" ")[0]


def script(text: str) -> str:
    """The script that most letters of a text belong to; NONE without letters."""
    letters: Counter[str] = Counter()
    for char, count in Counter(text).items():
        if char.isalpha():
            letters[_script(char)] += count
    return max(sorted(letters), key=letters.get) if letters else "NONE"


def repeated_words(words) -> np.ndarray:
    """For each text, its words in three-word windows that the text holds twice or more."""
    at, hashes = words.runs(3)
    keys = mix(hashes + words.text[at].astype(np.uint64) * np.uint64(0x9E37_79B9_7F4A_7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.text), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return np.bincount(words.text[covered], minlength=len(words.first) - 1)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The rows of `docs` with the plain counts and the vocabulary's measures in a struct `measured`.

    Null texts count as empty; an empty text has no tokens, and null measures.
    """
    kind = f"struct<{', '.join(f'{a}: {b}' for a, b in (c.split() for c in (COUNTS + ', ' + FERTILITY).split(', ')))}>"
    spark = docs.sparkSession
    fields = spark.createDataFrame([], f"measured {kind}").schema["measured"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = tokenizer.encoder()
        texts = [t or "" for t in batch.column("text").to_pylist()]
        words = split_words(batch.column("text"))
        columns = {
            "n_words": np.diff(words.first),
            "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": [repeated_lines(t) for t in texts],
            "n_repeat_words": repeated_words(words),
            "script": [script(t) for t in texts],
        }
        measures = [_fertility(encoder, t) for t in texts]
        columns |= dict(zip(MEASURES, zip(*measures, strict=True), strict=True))
        types = {f.name: pa.int64() if f.dataType.simpleString() == "bigint" else pa.string() if f.name == "script" else pa.float64() for f in fields.dataType}
        inner = pa.StructArray.from_arrays([pa.array(columns[n], t) for n, t in types.items()], names=list(types))
        return pa.record_batch([*batch.columns, inner], names=[*batch.schema.names, "measured"])

    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "measured"])
    return map_slices(rows, "text", run, StructType([*rows.schema, fields]))


def _fertility(encoder, text: str) -> tuple[int, float | None, float | None, float | None]:
    ids = np.frombuffer(encoder.packed(text), "<u4")
    if not len(ids):
        return 0, None, None, None
    counts = np.unique(ids, return_counts=True)[1]
    entropy = np.log2(len(ids)) - float((counts * np.log2(counts)).sum()) / len(ids)
    return len(ids), len(text) / len(ids), float(encoder.single_bytes[ids].mean()), entropy


def judge(measured: DataFrame) -> DataFrame:
    """Measured rows with `base_failed`, `fertile` and `kept`.

    Reads the rows twice, so they should be saved. A text without tokens, or
    alone in its language and length class, is never outside the bands.
    """
    group = F.coalesce("lang", F.concat(F.lit("script "), "measured.script"))
    keyed = measured.withColumns({"band": group, "length_class": F.floor(2 * F.log2("measured.n_tokens"))})
    middle = lambda name: F.percentile_approx(f"measured.{name}", 0.5, 10_000)
    language = keyed.groupBy("band").agg(middle("chars_per_token").alias("usual_chars"), middle("broken_share").alias("usual_broken"))
    like = keyed.groupBy("band", "length_class").agg(middle("token_entropy").alias("usual_entropy"))
    repeated = 100 * F.col("measured.n_repeat_words") > MOST_REPEATED * F.col("measured.n_words")
    outside = (
        (F.col("measured.chars_per_token") < LEAST_CHARS * F.col("usual_chars"))
        | (F.col("measured.broken_share") > F.col("usual_broken") + MORE_BROKEN)
        | (F.col("measured.token_entropy") < F.col("usual_entropy") - LESS_ENTROPY)
    )
    # Written first, so that Spark knows how small they are and moves no document to meet them.
    return (
        keyed.join(saved(language, "language-bands"), "band", "left")
        .join(saved(like, "length-bands"), ["band", "length_class"], "left")
        .withColumn("base_failed", (F.col("measured.n_words") < LEAST_WORDS) | repeated)
        .withColumn("fertile", ~F.coalesce(outside, F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & F.col("fertile"))
    )


def report(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Counts, measures and verdict of each document."""
    counts = [c.split()[0] for c in COUNTS.split(", ")]
    rows = docs.select("doc_id", "text", "lang")
    kept = judge(saved(measure(rows, tokenizer).drop("text"), "measured"))
    return kept.select("doc_id", *[f"measured.{c}" for c in counts], "base_failed", "kept", *[f"measured.{m}" for m in MEASURES])


def keep_good(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The documents that no rule rejects, with the columns they came with, whatever their names."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    kept = judge(saved(measure(docs.select("text", "lang", others), tokenizer), "measured")).where("kept")
    return kept.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
