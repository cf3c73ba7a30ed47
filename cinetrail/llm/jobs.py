"""The text operators applied to the tables of a folder.

Each job takes a session and a folder with ``<table>.parquet`` tables and returns
a DataFrame. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names
unless a path is given.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetrail.llm import (byte_bpe, decontaminate, exact_dedup, lexical_search, packing, pseudonyms, quality,
                           secret_scan, simhash_dedup, substring_dedup, token_files)
from cinetrail.llm.common import read_table
from cinetrail.session import scratch_path

# For trials only: set spark.cinetrail.pseudonymKey to a secret of your own.
TRIAL_KEY = "trial key, not a secret"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced by linked pseudonyms."""
    key = spark.conf.get("spark.cinetrail.pseudonymKey", TRIAL_KEY)
    return pseudonyms.pseudonymized(read_table(spark, folder, "documents"), key.encode())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those in plain sight, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    plain = F.filter("secrets", lambda s: ~s["encoded"])

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def pack_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    return packing.packed_documents(read_table(spark, folder, "documents"),
                                    tokenizer_file or tokenizer_path("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    return quality.scored_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as Arrow token files, then read back where each lies and its checksum."""
    files = token_files.write_token_files(
        read_table(spark, folder, "documents"), scratch_path(spark, "token-files"),
        tokenizer_file or tokenizer_path("word_bpe_49k.json"), width=np.uint16)  # 49,408 ids fit 16 bits
    return token_files.read_token_files(files)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because 50 or more in a row stand in an earlier one."""
    kept = substring_dedup.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def byte_encoded_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document under a rank-file vocabulary, with digests of its ids and of the text decoded from them."""
    ranks_file = ranks_file or tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks_file)
    return byte_bpe.decode_documents(encoded, ranks_file).select(
        "doc_id", (F.octet_length("ids") / byte_bpe.ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
