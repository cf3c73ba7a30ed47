"""Benchmark passages in documents, found by SimHash over windows of an item's size.

A window that is similar enough to an item shares a word shingle with it, so
windows are laid only where a document's shingle also stands in an item, in line
with that item. Their fingerprints meet those of the items of the same size
through an index over bit blocks: two fingerprints within the radius agree on at
least one of ``radius + 1`` blocks. Each candidate is then verified by its exact
similarity. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetrail.llm.common import id_and_text
from cinetrail.session import stage_table

SHINGLE = 5
SIMILARITY = 0.8
# Differing bits at a similarity of 0.8 average 9.7 with a deviation of 2.9, so
# practically no true pair lies beyond 20.
RADIUS = 20
BROADCAST_ROWS = 1_000_000
BITS = 64


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """Hashes of all runs of ``shingle`` words: letters and digits in lower case."""
    words = F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))
    # The outer transform computes the words once and names them for the inner one.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= shingle, F.transform(
        F.sequence(F.lit(0), F.size(w) - shingle),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]))).otherwise(F.array().cast("array<bigint>"))))


def simhash(hashes: Column) -> Column:
    """Bit by bit the majority of the hashes."""
    def bit(place: int) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, F.lit(place)) == 1))
        # The topmost bit is the sign of a 64-bit integer.
        return F.when(ones * 2 > F.size(hashes), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))

    value = bit(0)
    for place in range(1, BITS):
        value = value.bitwiseOR(bit(place))
    return value


def weighted_similarity(a: Column, b: Column) -> Column:
    """Common shingles over all shingles, each as often as it occurs."""
    def count(values, x):
        return F.size(F.filter(values, lambda y: y == x))

    common = F.aggregate(F.array_distinct(b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def _small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it holds few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY,
                       radius: int = RADIUS) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the best match.

    Compares windows of as many words as the item has by the weighted similarity
    of their five-word shingles. Case and punctuation don't count. Items under five
    words are too short to tell a leak and match nothing; so do null and empty
    texts. Repeated rows give one result row. Null ids are kept as a value.

    Returns ``doc_id, item_id, start`` (word shingles before the window) and
    ``similarity``; documents without a passage are absent.
    """
    items = id_and_text(benchmark, item_col, item_text_col).select(
        F.col("doc_id").alias("item_id"), shingle_hashes(F.col("text")).alias("item")).filter(F.size("item") > 0)
    items = stage_table(items.withColumn("item_print", simhash(F.col("item"))), "benchmark-items")
    known = stage_table(items.select(F.size("item").alias("size"), F.posexplode("item").alias("place", "hash"))
                        .distinct(), "benchmark-shingles")

    rows = id_and_text(documents, id_col, text_col)
    hits = (rows.select("doc_id", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "hash")).join(_small(known), "hash")
            .select("doc_id", "size", (F.col("at") - F.col("place")).alias("start")).distinct())
    starts = stage_table(hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("windows")),
                         "benchmark-windows")
    near = (rows.join(_small(starts.withColumnRenamed("doc_id", "_id")), F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("hashes", shingle_hashes(F.col("text"))))
    # A passage cut off at an end of the text is compared as far as it goes.
    windows = near.select("doc_id", F.explode("windows").alias("w"), "hashes").select(
        "doc_id", "w.start", "w.size",
        F.slice("hashes", F.greatest("w.start", F.lit(0)) + 1, F.col("w.size") + F.least("w.start", F.lit(0)))
        .alias("window"))
    windows = stage_table(windows.withColumn("window_print", simhash(F.col("window"))), "benchmark-prints")

    prints = windows.select("size", "window_print").distinct()
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]

    def blocks(value: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, a).bitwiseAND(
            F.lit((1 << (b - a)) - 1)).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])).alias("key")

    indexed = items.select(F.size("item").alias("size"), "item_print", blocks("item_print")).distinct()
    pairs = (prints.select("size", "window_print", blocks("window_print")).join(indexed, ["size", "key"])
             .filter(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= radius)
             .select("size", "window_print", "item_print").distinct())
    verified = (windows.join(pairs, ["size", "window_print"])
                .join(items.withColumn("size", F.size("item")), ["size", "item_print"])
                .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
                .filter(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return verified.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start"), F.col("best.similarity").alias("similarity"))
