"""Near-duplicate documents by SimHash, compared exactly in tiles.

Two fingerprints within ``radius`` bits agree fully on at least one of
``radius + 1`` bit blocks, so only fingerprints that share a block meet. Those
are compared in tiles: numpy exclusive-or and bit counts, with a tile pair
skipped when its population counts already differ by more than the radius.
Crowded blocks are split into several tiles, which spread over tasks. Each
comparison returns a spanning forest of its links, so a group of copies yields
as many links as members and not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.llm.common import id_and_text, map_batches
from cinetrail.operators.components import connected_components
from cinetrail.session import stage_table

SEED = 42
TILE = 256       # fingerprints on each side of one numpy comparison
MEMBERS = 2048   # fingerprints that one task row holds before a block is split


def simhash(words: list[bytes], shingle: int) -> int:
    """64-bit SimHash over the XXH64 of all runs of ``shingle`` words, repeats included.

    Fewer words form a single run; no words give zero.
    """
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    ends = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends.tolist())),
                         np.uint64, last)
    majority = _bit_sums(hashes) * 2 > last
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set."""
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # 255 ones still fit a byte, so eight bits add up at once
        part = hashes[start:start + 255].astype("<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").view(np.uint64).sum(axis=0).view(np.uint8)
    return total


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every whole text, A-Z in lower case."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # The bytes methods lower A-Z and split at ASCII white space only.
        values = [simhash(text.as_py().lower().split(), shingle) for text in batch.column("text")]
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))})

    rows = id_and_text(documents, id_col, text_col).withColumn("text", F.col("text").cast("binary"))
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest over all pairs of ``values`` that differ in at most ``radius`` bits."""
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    ones = np.bitwise_count(values).astype(np.int16)
    close = np.zeros((len(values), len(values)), bool)
    for a in range(0, len(values), TILE):
        rows = values[a:a + TILE]
        for b in range(a, len(values), TILE):
            if ones[b] - ones[min(a + TILE, len(values)) - 1] > radius:
                break  # population counts rise from here on
            tile = np.bitwise_count(rows[:, None] ^ values[None, b:b + TILE]) <= radius
            close[a:a + TILE, b:b + TILE] = tile
            close[b:b + TILE, a:a + TILE] = tile.T
    left, right = [], []
    waiting = np.ones(len(values), bool)
    for root in np.flatnonzero(close.sum(axis=1) > 1):
        stack = [root] if waiting[root] else []
        waiting[root] = False
        while stack:
            node = stack.pop()
            reached = np.flatnonzero(close[node] & waiting)
            waiting[reached] = False
            left.append(np.full(len(reached), node))
            right.append(reached)
            stack.extend(reached.tolist())
    if not left:
        return values[:0], values[:0]
    return values[np.concatenate(left)], values[np.concatenate(right)]


def fingerprint_links(distinct: DataFrame, radius: int, members: int = MEMBERS) -> DataFrame:
    """Links ``u, v`` that connect all ``fingerprint`` values within ``radius`` bits of each other."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    value = F.col("fingerprint")
    blocks = [F.struct(F.lit(i).alias("block"),
                       F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
              for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    keyed = distinct.select("fingerprint", F.explode(F.array(*blocks)).alias("key"))
    crowded = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > members)
               .select("key", F.ceil(F.col("n") / members).alias("parts")))
    # A crowded block is split by population count, and by hash where needed.
    ones = F.when(F.col("parts").isNotNull(), F.bit_count(value))
    part = F.pmod(F.xxhash64(value), F.col("parts"))
    tiles = (keyed.join(crowded, "key", "left").groupBy("key", ones.alias("ones"), part.alias("part"))
             .agg(F.collect_list("fingerprint").alias("members")))
    tiles = stage_table(tiles, "fingerprint-tiles")
    split = tiles.filter(F.col("ones").isNotNull())
    a, b = split.alias("a"), split.alias("b")
    apart = F.col("b.ones") - F.col("a.ones")
    later = (apart > 0) | ((apart == 0) & (F.col("b.part") > F.col("a.part")))
    across = (a.join(b, (F.col("a.key") == F.col("b.key")) & later & (apart <= radius))
              .select(F.concat("a.members", "b.members").alias("members")))
    compared = tiles.select("members").filter(F.size("members") > 1).union(across)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.column("members"):
            u, v = close_links(row.values.to_numpy(zero_copy_only=False).view(np.uint64), radius)
            if len(u):
                yield pa.record_batch({"u": pa.array(u.view(np.int64)), "v": pa.array(v.view(np.int64))})

    return map_batches(compared, run, "u long, v long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: its fingerprint and the smallest id it is linked to.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links. Null, empty and
    blank texts have fingerprint zero and link like any other. Null ids belong
    to a group but never name it. An empty table gives an empty result.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    rows = stage_table(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(first.select("fingerprint"), radius)
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = first.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stage_table(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
