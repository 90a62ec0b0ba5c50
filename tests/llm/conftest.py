"""Texts that the training-data tests share."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for these tests: prose, copies of it with few changes, and odd rows.
PROSE = " ".join(f"word{i * 7919 % 211} and{i % 13}" for i in range(120))


def odd_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, repeats, empty and very long ones."""
    words = PROSE.split(" ")
    shared = " ".join(words[20:60])
    return [
        PROSE,
        PROSE,
        PROSE.replace("word0 ", "changed "),
        PROSE.upper(),
        None,
        "",
        None,
        " \t\n ",
        "one",
        "one",
        "two words",
        "Two  Words",
        "spam " * 300,
        "spam " * 299 + "ham",
        f"before {shared} after",
        f"{shared}",
        f"x y z\n{shared}\n{shared}",
        "line\nline\n\nline \n",
        "a | b | c # $ % & < > *",
        "GNU General Public License, MIT license; CC-BY 4.0 cc by cc by. Apache License",
        "Licensed under CC BY-NC 4.0.",
        "naïve café 漢字 \U0001f600  nbsp em <|endoftext|> x",
        "long " + "y" * 70_000 + " " + PROSE * 40,
        "0 " * 5000,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with ids that are no row numbers, over several partitions."""
    rows = [(1000 - 7 * k, t, [None, "en", "fr"][k % 3], None, k) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01", "odd"])
def documents(spark, request):
    """A folder's documents as (doc_id, text) pairs, and the folder."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"])
    return list(zip(*(c.to_pylist() for c in table.columns), strict=True)), folder


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
