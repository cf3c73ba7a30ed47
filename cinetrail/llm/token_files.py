"""Token ids in Arrow files of equal-length sequences.

Documents are written in ascending id order, each run of ids as one file. Its
batches hold fixed-size lists: the token ids and a mask that is false on the
padding behind the last token. Every list has the same length, so the position of
any token follows by division and a reader maps the file and touches only what it
needs. A second file next to it lists the documents with their first position.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.llm.common import id_and_text, ship_package, slices_by_size
from cinetrail.llm.encode import ID_BYTES, text_encoder
from cinetrail.session import stage_table

SEQUENCE = 2048         # tokens in a row
BATCH_SEQUENCES = 256   # rows in a batch
SLICE_BYTES = 4 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a Spark path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenWriter:
    """Writes one file of sequences and its list of documents."""

    def __init__(self, path: str, length: int, id_type: pa.DataType, width: type):
        files, place = _open(path)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        self._length, self._width = length, width
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(width), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        self._documents_schema = pa.schema([("doc_id", id_type), ("first", pa.int64()), ("n_tokens", pa.int64())])
        self._sinks = [files.open_output_stream(place), files.open_output_stream(place + ".documents")]
        self._tokens = pa.ipc.new_file(self._sinks[0], self._schema)
        self._documents = pa.ipc.new_file(self._sinks[1], self._documents_schema)
        self._held: list[np.ndarray] = []
        self.count = self._held_count = 0

    def add(self, ids: pa.Array, encoded: list[bytes]) -> None:
        """Append documents with their token ids."""
        sizes = np.array([len(e) // ID_BYTES for e in encoded], np.int64)
        first = self.count + np.cumsum(sizes) - sizes
        self._documents.write_batch(pa.record_batch([ids, pa.array(first), pa.array(sizes)],
                                                    schema=self._documents_schema))
        self._held.append(np.frombuffer(b"".join(encoded), "<u4").astype(self._width))
        self.count += int(sizes.sum())
        self._held_count += int(sizes.sum())
        if self._held_count >= BATCH_SEQUENCES * self._length:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        """Write full batches, and at the end the padded rest."""
        tokens = np.concatenate([*self._held, np.zeros(0, self._width)])
        size = BATCH_SEQUENCES * self._length
        ready = len(tokens) if last else len(tokens) - len(tokens) % size
        for start in range(0, ready, size):
            part = tokens[start:min(start + size, ready)]
            mask = np.ones(-(-len(part) // self._length) * self._length, bool)
            mask[len(part):] = False
            part = np.pad(part, (0, len(mask) - len(part)))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self._length) for values in (part, mask)]
            self._tokens.write_batch(pa.record_batch(lists, schema=self._schema))
        self._held = [tokens[ready:]]
        self._held_count = len(tokens) - ready

    def close(self) -> None:
        self._flush(True)
        for part in (self._tokens, self._documents, *self._sinks):
            part.close()


class TokenReader:
    """Random access to the tokens of one file."""

    def __init__(self, path: str):
        files, place = _open(path)
        local = isinstance(files, fs.LocalFileSystem)
        self._file, self._listing = (pa.ipc.open_file(pa.memory_map(p) if local else files.open_input_file(p))
                                     for p in (place, place + ".documents"))
        self.length = self._file.schema.field("ids").type.list_size
        self._at, self._batch = -1, np.zeros(0)

    def documents(self) -> Iterator[pa.RecordBatch]:
        """``doc_id, first, n_tokens`` in file order."""
        return map(self._listing.get_batch, range(self._listing.num_record_batches))

    def parts(self, first: int, count: int) -> Iterator[np.ndarray]:
        """Views of ``count`` token ids from position ``first``, one from each batch they lie in."""
        size = BATCH_SEQUENCES * self.length
        while count:
            if first // size != self._at:
                self._at = first // size
                self._batch = self._file.get_batch(self._at).column("ids").flatten().to_numpy(zero_copy_only=True)
            part = self._batch[first % size:first % size + count]
            yield part
            first, count = first + len(part), count - len(part)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE,
                      width: type = np.uint32) -> DataFrame:
    """Encode whole texts and write them below ``folder`` in ascending id order.

    ``end_id`` follows each document; a null or empty text is that id alone. Null ids
    come first. ``width`` is the stored integer type and must hold every id. A task
    that runs again writes new files, and only those it reports count.

    Returns ``part, path, n_tokens, before``: the files in order, with the tokens in
    all files before each. An empty table gives no files.
    """
    rows = id_and_text(documents, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ship_package(documents.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part = None, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            if batch.num_rows and writer is None:
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
                writer = TokenWriter(path, length, batch.schema.field("doc_id").type, width)
            for low, high in slices_by_size(batch.column("text"), SLICE_BYTES):
                cut = batch.slice(low, high - low)
                encoded = text_encoder(tokenizer_file).encode(cut.column("text").to_pylist())
                writer.add(cut.column("doc_id"), [ids + end for ids in encoded])
        if writer is not None:
            writer.close()
            yield pa.record_batch({"part": [part], "path": [path], "n_tokens": [writer.count]})

    files = stage_table(rows.mapInArrow(write, "part long, path string, n_tokens long"), "token-file-list")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row for each file
    return files.withColumn("before", before)


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read written files back, one row per document.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the tokens of all documents
    before it, its own, and the CRC-32 of its ids as little-endian unsigned 32-bit
    integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = TokenReader(row["path"])
                for documents in reader.documents():
                    sums = []
                    for first, count in zip(documents["first"].to_pylist(), documents["n_tokens"].to_pylist()):
                        crc = 0
                        for part in reader.parts(first, count):
                            crc = zlib.crc32(part.astype("<u4"), crc)
                        sums.append(crc)
                    start = documents["first"].to_numpy() + row["before"]
                    yield pa.record_batch({"doc_id": documents["doc_id"], "start": pa.array(start),
                                           "n_tokens": documents["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())})

    parts = max(1, files.count())
    return files.repartitionByRange(parts, "part").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
