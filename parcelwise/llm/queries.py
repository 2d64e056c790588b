"""Training-data jobs over a folder of tables: ``documents``, ``embeddings``, ``pages``,
``benchmark`` and ``labels``.

Every function takes the session and the folder and reads whole tables. Tokenizer files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm import (
    best_fit,
    decontaminate,
    licenses,
    line_templates,
    packing,
    quality,
    ranked_search,
    sharding,
    simhash,
    suffixes,
    tokens,
    url_policy,
    vector_codes,
)
from parcelwise.llm.stored import stored

MAX_TOKENS = 2048
SHARDS = 40
# Host, path prefix and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 400-byte string which occurs elsewhere, and what is left."""
    found = suffixes.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple counts, language score and verdict for each document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(docs, quality.log_ratios(docs, read_table(spark, data_dir, "labels")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed one context of 2,048."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the least id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items these are."""
    found = decontaminate.find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address and its aliases."""
    return url_policy.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes, with each document's place and checksum."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices found in documents, with their place and how much of the text is there."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_dropped", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json")
    )


def vector_codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 8-byte code for each vector, with what it loses, by itself and over all vectors of its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    codes = stored(vector_codes.encode_vectors(vectors, codebooks), "vector-codes")
    by_label = stored(codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return ranked_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 4,096 tokens as possible, uncut unless longer."""
    return best_fit.pack_whole_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
