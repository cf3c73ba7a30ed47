"""Exact duplicates by text digest, with frequent digests split off.

A Misra-Gries pass finds the few digests that may hold a large share of all
rows. Their exact sizes and surviving rows form a table of bounded size, which
is broadcast, so the rows of a huge group of copies are decided where they lie.
All other digests are shuffled in the ordinary way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.llm.common import ASCII_SPACE, id_and_text
from cinetrail.session import stage_table

# A digest counts as frequent above this share of all rows; at most 1 / share digests can.
FREQUENT_SHARE = 0.001


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Texts are equal when they match after all ASCII white space is deleted.
    Of each group the row with the most characters stays, then the one with the
    smallest id. A null text counts as empty, so empty and blank texts form one
    group. A null id ranks after all others. Of rows that repeat the same id and
    text exactly one stays. An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = F.col("text")
    rows = id_and_text(documents, id_col, text_col).select(
        "doc_id", F.sha2(_without_space(text), 256).alias("digest"), F.char_length(text).alias("length"))
    # Stored, so that texts are read and hashed once and row numbers stay fixed.
    rows = stage_table(rows.select("*", F.monotonically_increasing_id().alias("row"),
                                   F.xxhash64("digest").alias("key")), "text-digests")
    order = F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("no_id"),
                     F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))

    frequent = rows.stat.freqItems(["key"], frequent_share).select(F.explode("key_freqItems").alias("key"))
    # At most 1 / share candidate keys, and so as many winners.
    winners = (rows.join(F.broadcast(frequent), "key").groupBy("digest")
               .agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best")))
    winners = F.broadcast(stage_table(winners, "frequent-texts"))
    hot = rows.join(winners, "digest")
    group = Window.partitionBy("digest")
    rest = (rows.join(winners, "digest", "left_anti")
            .withColumn("group_size", F.count(F.lit(1)).over(group)).withColumn("best", F.min(order).over(group)))
    return hot.select(*rest.columns).union(rest).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def _without_space(text):
    for space in ASCII_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


# DuckDB statement for the same result.
EXACT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER g AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
