"""Removal of long passages that repeat an earlier document word for word.

Every document is cut into blocks of half a passage's length. A passage shared
by two documents holds a whole block of each, so a rolling window that meets
another document's block marks where to look. The block index is a bit filter of
bounded size; it may only mark too much. Around the marks, every run of a
passage's length is compared by hash across all documents, which extends each hit
to the full repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.llm.common import id_and_text, map_batches, slices_by_size
from cinetrail.session import stage_table

SEGMENTS = 64           # parts in which the filter is built
BITS_PER_BLOCK = 16
PLACES = 8              # bits set for each block; about one unknown block in 1,700 passes
MOST_FILTER_BITS = 1 << 31
SLICE_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, kept between documents."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = (np.cumprod(np.append(np.ones(1, np.uint64), np.full(size, base, np.uint64)))
                                for base in (BASE, INVERSE))
        return cls.up[:n], cls.down[:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    if len(words) < length:
        return words[:0]
    up, down = _Powers.get(len(words))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up)))
    runs = (total[length:] - total[:-length]) * down[:len(words) - length + 1]
    return (runs ^ (runs >> np.uint64(32))) * np.uint64(BASE)


def _filter_place(hashes: np.ndarray, number: int, segment_bits: int) -> np.ndarray:
    """One of the bit places of each hash within its segment of the filter."""
    step = (hashes >> np.uint64(27)) | np.uint64(1)
    return (hashes + np.uint64(number) * step) & np.uint64(segment_bits - 1)


def _segment(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)).astype(np.int64)


def _contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter (segments x bytes) holds each hash; it never misses one."""
    left = np.arange(len(hashes))
    for number in range(PLACES):  # most hashes go after one or two places
        rest = hashes[left]
        place = _filter_place(rest, number, bits.shape[1] * 8)
        held = (bits[_segment(rest), place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
        left = left[held == 1]
    found = np.zeros(len(hashes), bool)
    found[left] = True
    return found


def block_filter(rows: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the blocks found in any document, and of those found at least twice."""
    block = length // 2

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes = [run_hashes(word_hashes(words), block)[::block]
                  for words in (text.as_py().split() for text in batch.column("text")) if len(words) >= length]
        if hashes:
            hashes = np.concatenate(hashes)
            hashes = hashes[np.argsort(_segment(hashes), kind="stable")]
            edges = np.searchsorted(_segment(hashes), np.arange(SEGMENTS + 1))
            yield pa.record_batch({"segment": pa.array(range(SEGMENTS), pa.int32()),
                                   "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])])})

    blocks = stage_table(map_batches(rows, cut, "segment int, hashes binary"), "text-blocks")
    count = (blocks.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0) // 8
    wanted = min(MOST_FILTER_BITS, max(SEGMENTS * 1024, count * BITS_PER_BLOCK))
    segment_bits = 1 << ((wanted // SEGMENTS - 1).bit_length())

    def fill(table: pa.Table) -> pa.Table:
        values, times = np.unique(np.concatenate([np.frombuffer(part.as_py(), np.uint64)
                                                  for part in table.column("hashes")]), return_counts=True)
        filled = []
        for kept in (values, values[times > 1]):
            bits = np.zeros(segment_bits, np.uint8)
            for number in range(PLACES):
                bits[_filter_place(kept, number, segment_bits)] = 1
            filled.append(np.packbits(bits, bitorder="little").tobytes())
        return pa.table({"segment": table.column("segment")[:1], "any": [filled[0]], "twice": [filled[1]]})

    found = np.zeros((2, SEGMENTS, segment_bits // 8), np.uint8)
    for row in blocks.groupBy("segment").applyInArrow(fill, "segment int, any binary, twice binary").collect():
        found[:, row["segment"]] = [np.frombuffer(row["any"], np.uint8), np.frombuffer(row["twice"], np.uint8)]
    return found[0], found[1]


def _marked_runs(words: np.ndarray, length: int, known: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Starts of the runs of ``length`` words that hold a block known from another place."""
    block = length // 2
    rolling = run_hashes(words, block)
    hit = _contains(known, rolling)
    hit[::block] = _contains(twice, rolling[::block])  # a document's own blocks are always known
    before = np.concatenate(([0], np.cumsum(hit)))
    starts = np.arange(len(words) - length + 1)
    return starts[before[starts + length - block + 1] > before[starts]]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the overlapping runs that begin at ascending ``starts``."""
    breaks = np.flatnonzero(np.diff(starts) > length) + 1
    return starts[np.concatenate(([0], breaks))], starts[np.concatenate((breaks - 1, [len(starts) - 1]))] + length


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``doc_id, first, last``: word ranges that repeat a document with a smaller id."""
    known, twice = block_filter(rows, length)
    filters = rows.sparkSession.sparkContext.broadcast((known, twice))

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known, twice = filters.value
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for low, high in slices_by_size(batch.column("text"), SLICE_BYTES):
            hashes, owners, starts = [], [], []
            for row in range(low, high):
                words = batch.column("text")[row].as_py().split()
                if len(words) < length:
                    continue
                words = word_hashes(words)
                marked = _marked_runs(words, length, known, twice)
                if len(marked):
                    hashes.append(run_hashes(words, length)[marked])
                    owners.append(np.full(len(marked), ids[row]))
                    starts.append(marked)
            if not hashes:
                continue
            hashes, owners, starts = map(np.concatenate, (hashes, owners, starts))
            order = np.lexsort((starts, owners, hashes))
            hashes, owners, starts = hashes[order], owners[order], starts[order]
            fresh = np.append(True, hashes[1:] != hashes[:-1])
            least = owners[fresh][np.cumsum(fresh) - 1]
            # A run that repeats a document of this slice is settled here, so that a passage
            # in very many documents sends on one document from each slice.
            settled = owners > least
            yield _result(owners[~settled], starts[~settled], starts[~settled] + length, hashes[~settled], False)
            order = np.lexsort((starts[settled], owners[settled]))
            own, begin = owners[settled][order], starts[settled][order]
            for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
                if len(part):
                    first, last = _spans(begin[part], length)
                    spread = xxhash.xxh64_intdigest(str(own[part[0]]).encode())
                    yield _result(np.full(len(first), own[part[0]]), first, last,
                                  np.full(len(first), spread, np.uint64), True)

    runs = map_batches(rows.filter(F.col("doc_id").isNotNull()), compare,
                       "run long, settled boolean, doc_id long, first int, last int")
    least = F.min("doc_id").over(Window.partitionBy("run", "settled"))
    return (runs.withColumn("least", least).filter(F.col("settled") | (F.col("doc_id") > F.col("least")))
            .select("doc_id", "first", "last"))


def _result(owners, first, last, hashes, settled: bool) -> pa.RecordBatch:
    return pa.record_batch({
        "run": pa.array(hashes.view(np.int64)), "settled": pa.array(np.full(len(owners), settled)),
        "doc_id": pa.array(owners.astype(np.int64)), "first": pa.array(first.astype(np.int32)),
        "last": pa.array(last.astype(np.int32))})


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 50) -> DataFrame:
    """Drop every word that lies in ``length`` consecutive words of an earlier document.

    Words are separated by ASCII white space and compared unchanged; earlier means
    a smaller id, and all documents are judged as they came in. Ids are integers
    and unique, but for rows repeated in full. A null text has no words. A row
    without id keeps all its words and takes none from others. An empty table gives
    an empty result.

    Returns ``doc_id, n_words, n_removed, kept_text``, the words that stay joined by
    single spaces.
    """
    rows = id_and_text(documents, id_col, text_col).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(rows, length).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for low, high in slices_by_size(batch.column("text"), SLICE_BYTES):
            part = batch.slice(low, high - low)
            counts, removed, kept = [], [], []
            for text, first, last in zip(*(part.column(name) for name in ("text", "first", "last"))):
                words = text.as_py().split()
                counts.append(len(words))
                if first.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, first.values.to_numpy(), 1)
                    np.add.at(depth, last.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    joined = rows.join(spans, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "first", "last")
    return map_batches(joined, cut, "doc_id long, n_words long, n_removed long, kept_text string")
