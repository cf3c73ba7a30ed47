"""Best-fit packing of token sequences.

Documents are cut into pieces of at most the capacity and packed best-fit: the
longest pieces go first, each into the fullest sequence that still has room.
Pieces of equal length are interchangeable, so the sweep matches runs: all
pieces of one length against all sequences with one gap. Its state is bounded by
the capacity, not by the corpus. Pieces are ranked within their length on Spark
and look up their place by rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.llm.common import id_and_text, map_batches, slices_by_size
from cinetrail.llm.encode import ID_BYTES, text_encoder
from cinetrail.session import stage_table

SLICE_BYTES = 4 << 20  # text encoded at once
RANK_ROWS = 50_000     # pieces of one length that are ranked in one group


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut into pieces.

    Only documents longer than ``capacity`` are cut; all but their first piece
    are full. Returns ``doc_id, piece, start, length, ids_crc32`` and, with
    ``keep_ids``, the ids themselves as little-endian unsigned 32-bit integers.
    """
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for low, high in slices_by_size(batch.column("text"), SLICE_BYTES):
            part = batch.slice(low, high - low)
            rows, pieces, starts, parts = [], [], [], []
            for row, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                ids += end
                total = len(ids) // ID_BYTES
                first = (total - 1) % capacity + 1
                edges = [0, *range(first, total + 1, capacity)]
                rows += [row] * (len(edges) - 1)
                pieces += range(len(edges) - 1)
                starts += edges[:-1]
                parts += [ids[a * ID_BYTES:b * ID_BYTES] for a, b in zip(edges, edges[1:])]
            columns = {"doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())),
                       "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                       "length": pa.array([len(p) // ID_BYTES for p in parts], pa.int64()),
                       "ids_crc32": pa.array(map(zlib.crc32, parts), pa.int64())}
            if keep_ids:
                columns["ids"] = pa.array(parts, pa.binary())
            yield pa.record_batch(columns)

    rows = id_and_text(documents, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return map_batches(rows, run, schema + (", ids binary" if keep_ids else ""))


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length best-fit, longest first.

    Returns runs ``(length, first_rank, size, first_sequence, offset)``: the
    pieces of a length with ranks from ``first_rank`` lie at ``offset`` of
    consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, size)
    rooms: list[int] = []                        # the keys of gaps, ascending
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, size = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:  # nothing has room: open as many sequences as the rest fills
                room, first, size = capacity, opened, -(-left // (capacity // length))
                opened += size
            fits = room // length
            used = min(size, max(1, left // fits))
            if used < size:
                _add(gaps, rooms, room, first + used, size - used)
            for _ in range(min(fits, -(-left // used))):
                now = min(used, left)
                placed.append((length, rank, now, first, capacity - room))
                rank, left = rank + now, left - now
                if now < used:
                    _add(gaps, rooms, room, first + now, used - now)
                    used = now
                room -= length
            _add(gaps, rooms, room, first, used)
    return placed


def _add(gaps: dict, rooms: list[int], room: int, first: int, size: int) -> None:
    if room and size:
        if room not in gaps:
            bisect.insort(rooms, room)
        gaps.setdefault(room, []).append((first, size))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Every sequence is filled from offset 0 without gaps. Rows may repeat; each
    gets a place of its own. ``length`` must lie in 1 to ``capacity``. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    lengths = stage_table(pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in lengths.collect()}  # capacity rows at most
    # A length may be that of a third of all pieces, so its ranks are counted in parts.
    parts = lengths.select("length", F.ceil(F.col("n") / RANK_ROWS).alias("_parts"))
    parted = (pieces.join(F.broadcast(parts), "length")
              .withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_parts"))).drop("_parts"))
    sizes = parted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    sizes = stage_table(sizes.select("length", "_part", before.alias("_before")), "piece-parts")
    runs = spark.createDataFrame(best_fit_runs(counts, capacity),
                                 "length long, _rank long, _size long, _sequence long, offset long")
    rank = (F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
            + F.col("_before"))
    ranked = parted.join(sizes, ["length", "_part"]).withColumn("_at", rank)
    inside = (F.col("_at") >= F.col("_rank")) & (F.col("_at") < F.col("_rank") + F.col("_size"))
    return (ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & inside)
            .withColumn("sequence_id", F.col("_sequence") + F.col("_at") - F.col("_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, cut and pack whole texts; one row per piece.

    A null or empty text is a document of ``end_id`` alone. Returns ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = stage_table(token_pieces(documents, tokenizer_file, capacity, end_id, id_col, text_col), "token-pieces")
    return pack(pieces, capacity)
