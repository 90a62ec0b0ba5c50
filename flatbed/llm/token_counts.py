"""Token counts of texts, kept in a cache that later runs reuse.

The cache is a folder of Parquet files: the digest of a text, the digest of
the vocabulary file, and the count. Texts found there are not encoded again;
each distinct text that is missing is encoded once, whatever the number of its
copies, and its count is appended.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.encoders import Tokenizer
from flatbed.llm.frames import map_slices

CACHE = "text_digest binary, n_tokens long, vocabulary string"


def text_digest(text: Column) -> Column:
    """The digest that stands for a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Counts stored for one vocabulary, one row for each text."""
    try:
        stored = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE)
    stored = stored.where(F.col("vocabulary") == version)
    return stored.groupBy("text_digest").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str) -> DataFrame:
    """Counts of whole texts: doc_id, n_bytes, n_tokens; one row for each row of `docs`.

    `cache` is a folder on storage that the cluster shares. Two runs may append
    to it at once: they may store a text twice, with the same count.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text_digest(F.col("text")).alias("text_digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    texts = docs.select(text_digest(F.col("text")).alias("text_digest"), text.alias("text"))
    known = read_cache(spark, cache, tokenizer.version)
    missing = texts.join(known, "text_digest", "left_anti").groupBy("text_digest").agg(F.first("text").alias("text"))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = tokenizer.encoder()
        counts = np.array([len(encoder.packed(t)) // 4 for t in batch.column("text").to_pylist()], np.int64)
        return pa.record_batch([batch.column("text_digest"), pa.array(counts)], names=["text_digest", "n_tokens"])

    counted = map_slices(missing, "text", count, "text_digest binary, n_tokens long")
    counted.withColumn("vocabulary", F.lit(tokenizer.version)).write.mode("append").parquet(cache)
    return keyed.join(read_cache(spark, cache, tokenizer.version), "text_digest").select("doc_id", "n_bytes", "n_tokens")
