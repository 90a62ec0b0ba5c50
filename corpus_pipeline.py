"""From raw documents to packed training sequences, in stages.

Every stage takes the session, the documents that the stage before it kept and
the folder of input tables. All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm import exact_copies, near_copies, packing, quality, repeats
from flatbed.llm.encoders import Tokenizer, vocabulary
from flatbed.llm.frames import saved
from flatbed.llm.jobs import LANGUAGES, TOKENS, documents


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality rules reject."""
    return quality.keep_good(docs, Tokenizer(spark, vocabulary(LANGUAGES)))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.keep_owners(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that share 80 % of their five-word shingles."""
    return near_copies.keep_first(docs, shingle=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return repeats.cut_repeats(docs, window=50)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs, Tokenizer(spark, vocabulary(TOKENS)))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table; what each returns is written before the next reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
