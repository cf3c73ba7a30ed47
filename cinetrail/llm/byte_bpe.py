"""Byte-level BPE by rank files, merged by a sentencepiece model made from the vocabulary.

The rank file lists byte strings with their ranks. Each byte is mapped to a letter
of its own and each entry becomes a sentencepiece piece that scores its negative
rank, so the library merges exactly the pairs that byte-level BPE merges, in the
same order. Nothing is trained and nothing normalised. Texts are first split by the
pattern that belongs to the vocabulary; decoding maps the pieces back to bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
import struct
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cinetrail.llm.common import id_and_text, map_batches, slices_by_size

ID_BYTES = 4
SLICE_BYTES = 4 << 20      # text encoded at once
LONG_TEXT = 1 << 20        # longer texts are split piece by piece, not into one list
MOST_WORDS = 600_000       # pieces whose ids a worker remembers

# The published split pattern: contractions, then runs of letters, of numbers and of other
# characters, each with one space before it, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"""

# The same for Latin-1 texts. Python's \d lacks the raised and broken numbers, and its \s has
# the separators 0x1C to 0x1F, which are not white space in Unicode.
_LATIN_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\s\w]|[_\x1c-\x1f])+"
    r"|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")

_FIRST_LETTER = 0x100  # byte b is written as the character 0x100 + b
_TO_LETTERS = {b: _FIRST_LETTER + b for b in range(256)}
_TO_BYTES = {_FIRST_LETTER + b: b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file: a base64 word and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, filter(bytes.strip, lines))}


def _varint(value: int) -> bytes:
    parts = bytearray()
    while value > 0x7F:
        parts.append(value & 0x7F | 0x80)
        value >>= 7
    parts.append(value)
    return bytes(parts)


def _message(number: int, body: bytes) -> bytes:
    """A length-delimited protocol buffer field."""
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the places in ``pieces``, best first."""
    normal, unknown = b"\x18\x01", b"\x18\x02"  # field 3: the kind of the piece
    parts = []
    for place, piece in enumerate(pieces):
        letters = piece.decode("latin-1").translate(_TO_LETTERS).encode()
        parts.append(_message(1, _message(1, letters) + b"\x15" + struct.pack("<f", -place) + normal))
    parts.append(_message(1, _message(1, b"<unk>") + unknown))
    parts.append(_message(2, b"\x18\x02"))  # trainer: model type BPE
    # Normaliser: identity, and neither adds, removes nor escapes spaces.
    parts.append(_message(3, _message(1, b"identity") + b"\x18\x00\x20\x00\x28\x00"))
    return b"".join(parts)


def _ranges(characters: set[str]) -> str:
    """The characters as ranges of a character class."""
    codes = sorted(map(ord, characters))
    runs = itertools.groupby(enumerate(codes), key=lambda pair: pair[1] - pair[0])
    ends = [(run[0][1], run[-1][1]) for run in (list(group) for _, group in runs)]
    return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ends)


@functools.cache
def _any_split():
    """The split pattern for all texts.

    The ``regex`` library may know letters and numbers of a later Unicode version
    than the tiktoken library, whose classes count; the surplus is taken out.
    """
    import regex
    import tiktoken
    every = "\0".join(map(chr, itertools.chain(range(1, 0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    classes = {}
    for name, kind in (("letter", r"\p{L}"), ("number", r"\p{N}")):
        known = tiktoken.Encoding(name, pat_str=kind, mergeable_ranks=single, special_tokens={})
        surplus = set(regex.findall(kind, every)) - set(bytes(known.encode_ordinary(every)).decode())
        classes[name] = f"[{kind}--[{_ranges(surplus)}]]" if surplus else kind
    return regex.compile("(?V1)" + SPLIT.replace("{letter}", classes["letter"]).replace("{number}", classes["number"]))


def split_text(text: str) -> Iterator[list[str]]:
    """The pieces of a text in order, in lists of bounded length; joined they are the text."""
    try:
        text.encode("latin-1")
        pattern = _LATIN_SPLIT
    except UnicodeEncodeError:
        pattern = _any_split()
    if len(text) <= LONG_TEXT:
        yield pattern.findall(text)
        return
    matches = pattern.finditer(text)
    while part := [match[0] for match in itertools.islice(matches, 100_000)]:
        yield part


class _PieceIds(dict):
    """Ids of text pieces, found when first asked for; of too many, the older half stays."""

    def __init__(self, ranks: dict[bytes, int], model):
        super().__init__()
        # A piece that stands in the vocabulary as a whole is one token, even if no merges lead to it.
        self._whole = {piece: array("I", [rank]).tobytes() for piece, rank in ranks.items()}
        self._ranks = sorted(ranks.values())
        self._merge = model.encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_WORDS:  # frequent pieces come early
            for old in list(itertools.islice(self, MOST_WORDS // 2, None)):
                del self[old]
        data = piece.encode()
        ids = self._whole.get(data)
        if ids is None:
            places = self._merge(data.decode("latin-1").translate(_TO_LETTERS))
            ids = array("I", map(self._ranks.__getitem__, places)).tobytes()
        self[piece] = ids
        return ids


class ByteBpe:
    """Encodes texts to ranks as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        from sentencepiece import SentencePieceProcessor
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        model = SentencePieceProcessor(model_proto=sentencepiece_model(sorted(ranks, key=ranks.__getitem__)))
        self._ids = _PieceIds(ranks, model)
        self._pieces = {rank: model.id_to_piece(place).translate(_TO_BYTES).encode("latin-1")
                        for place, rank in enumerate(sorted(ranks.values()))}

    def encode(self, text: str) -> bytes:
        return b"".join([b"".join(map(self._ids.__getitem__, pieces)) for pieces in split_text(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._pieces.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=1)
def byte_bpe(ranks_file: str) -> ByteBpe:
    """The coder of this worker process, kept between tasks."""
    return ByteBpe(read_ranks(ranks_file))


def encode_documents(documents: DataFrame, ranks_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, control strings read as ordinary text.

    Returns ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers in one
    binary value. A null or empty text has none. Repeated rows and null ids come back as
    they are; an empty table gives an empty result. ``ranks_file`` must be visible to
    every worker.
    """
    rows = id_and_text(documents, id_col, text_col)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks_file)
        for low, high in slices_by_size(batch.column("text"), SLICE_BYTES):
            part = batch.slice(low, high - low)
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "ids": pa.array([coder.encode(t.as_py()) for t in part.column("text")], pa.binary())})

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``data``, the bytes that the ``ids`` of ``encode_documents`` stand for."""
    rows = encoded.select("doc_id", "ids")

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks_file)
        for low, high in slices_by_size(batch.column("ids"), SLICE_BYTES):
            part = batch.slice(low, high - low)
            yield part.append_column("data", pa.array([coder.decode(i.as_py()) for i in part.column("ids")], pa.binary()))

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, data binary")
