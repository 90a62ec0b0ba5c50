"""Ready-made jobs over a folder of tables (`documents`, `pages`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm import (
    articles,
    byte_pairs,
    exact_copies,
    importance,
    licenses,
    merkle,
    near_copies,
    packing,
    quality,
    repeats,
    secrets,
    token_counts,
    url_rules,
)
from flatbed.llm.encoders import Tokenizer, vocabulary
from flatbed.session import read_table, run_dir

#: Vocabulary that counts and packing use, and the one for many languages.
TOKENS = "byte_bpe_50k.json"
LANGUAGES = "byte_bpe_multi_50k.tiktoken"

#: Texts of more tokens than this are over the limit.
TOKEN_LIMIT = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(documents(spark, data_dir), Tokenizer(spark, vocabulary(TOKENS)))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with a cache of its own for this run."""
    tokenizer = Tokenizer(spark, vocabulary(TOKENS))
    counted = token_counts.count_tokens(documents(spark, data_dir), tokenizer, run_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = near_copies.near_copies(documents(spark, data_dir), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    tokenizer = Tokenizer(spark, vocabulary(LANGUAGES))
    decoded = byte_pairs.decode(byte_pairs.encode(documents(spark, data_dir), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.report(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and what they measured."""
    return quality.report(documents(spark, data_dir), Tokenizer(spark, vocabulary(LANGUAGES)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go because an earlier one has the same 13 words in a row."""
    found = repeats.repeats(documents(spark, data_dir), window=13)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def exact_copy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of all that hold the same text."""
    return exact_copies.report(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return articles.extract(pages, articles.learn(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


#: Rules for urls: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is blocked or allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, data_dir, "pages"), rules).drop("url")


#: Capital letters of ASCII and their small ones.
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: One document in so many is checked with its capitals gone, to see that the manifest notices.
TAMPERED = 5


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle tree over all documents: each one's witness, and whether the document still leads to the root."""
    docs = documents(spark, data_dir)
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.leaf_digest(*others, F.col("text"))
    changed = merkle.leaf_digest(*others, F.translate("text", CAPITALS, SMALL))
    tampered = F.crc32(F.col("doc_id").cast("string")) % TAMPERED == 0
    found = merkle.witnesses(docs, leaf, tampered=F.when(tampered, changed))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.witness_digest(F.col("witness")).alias("proof_sha256"),
        merkle.fold(F.coalesce("tampered", "leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten in a hundred documents, drawn so that their words are spread like those of the benchmark."""
    found = importance.resample(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), percent=10)
    return found.drop("n_words")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, in plain sight or encoded."""
    found = secrets.scan(documents(spark, data_dir))
    plain = F.filter("secrets", lambda s: s["layers"] == "")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spell = lambda spans: F.array_join(
        F.array_distinct(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))), ","
    )
    return found.select(
        "doc_id", *map(count, secrets.KINDS), F.sha2(spell(plain), 256).alias("base_sha256"), spell(F.col("secrets")).alias("spans")
    )
