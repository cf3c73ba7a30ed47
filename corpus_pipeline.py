"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet in between, so a
stage that fails is repeated alone. All but the last return documents as they are,
with all their columns. Null texts count as empty, stages decide row by row where ids
repeat or are missing, and an empty table passes through as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetrail.llm import decontaminate, exact_dedup, packing, quality, simhash_dedup
from cinetrail.llm.common import read_table
from cinetrail.llm.jobs import tokenizer_path
from cinetrail.session import stage_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels of the folder."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(docs, model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts are one group."""
    rows = NumberedRows(docs)
    copies = exact_dedup.exact_copies(rows.table, id_col="row", text_col="doc.text").filter(~F.col("kept"))
    return rows.without(copies.select("doc_id.number"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = NumberedRows(docs)
    groups = simhash_dedup.near_duplicates(rows.table, id_col="row", text_col="doc.text")
    return rows.without(groups.filter(F.col("doc_id.number") != F.col("component_id.number")).select("doc_id.number"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item; null and empty texts stay."""
    rows = NumberedRows(docs)
    found = decontaminate.benchmark_passages(rows.table, read_table(spark, sf_dir, "benchmark"), id_col="row.number",
                                             text_col="doc.text")
    return rows.without(found.select(F.col("doc_id").alias("number")).distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces in sequences of 1024 tokens."""
    return packing.packed_documents(docs, tokenizer_path("byte_bpe_50k.json"))


class NumberedRows:
    """Documents under a ``row`` that is unique even where ids repeat or are null.

    It sorts like the id, null ids last. The document lies in a column of its own, so
    its columns can have any names. Stored, so that the numbers stay fixed.
    """

    def __init__(self, docs: DataFrame):
        row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                       F.monotonically_increasing_id().alias("number"))
        doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
        self.table = stage_table(docs.select(row.alias("row"), doc.alias("doc")), "numbered-documents")

    def without(self, dropped: DataFrame) -> DataFrame:
        """The documents but those whose ``number`` is in ``dropped``."""
        return self.table.join(dropped, F.col("row.number") == F.col("number"), "left_anti").select("doc.*")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
