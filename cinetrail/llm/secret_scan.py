"""Secrets in texts, also under layers of encoding.

A worklist starts with the text itself. Every layer is scanned, and what it
holds in URL, Unicode, base64 or compressed form joins the list, until nothing
new appears. Compressed layers may be gzip, zlib, bzip2 or raw deflate. Each layer
knows where its characters stand in the text, so all findings come back as spans of
the text.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import bz2
import codecs
import hashlib
import re
import urllib.parse
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cinetrail.llm.common import id_and_text, map_batches

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#([0-9]{1,7});|&#[xX]([0-9A-Fa-f]{1,6});")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")

# What binary data starts with in URL form: gzip, zlib and bzip2.
_PACKED_URL = re.compile(r"(?:%1[Ff]%8[Bb]|x%(?:01|5[Ee]|9[Cc]|[Dd][Aa])|BZh[1-9]1AY%26SY)"
                         r"(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/-])*")
_CONTROLS = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f]")

# Compressed data is unfolded and scanned in pieces of so many bytes. Each starts with the end of
# the one before, so a secret or a further layer up to that length is never cut.
PIECE_BYTES = 16 << 20
OVERLAP = 1 << 20


class Layer:
    """A decoded text and where its characters stand in the layer above.

    ``runs`` holds, for each run of characters, its start here and its start and end
    above; the end is -1 where text was copied as it is. Without runs, all of the text
    stands for one span above.
    """

    def __init__(self, text: str, above: Layer | None = None, runs: tuple[array, array, array] | None = None,
                 whole: tuple[int, int] = (0, 0)):
        self.text, self.above, self._runs, self._whole = text, above, runs, whole

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The span in the base text of some characters of this layer."""
        layer = self
        while layer.above is not None:
            start, end = layer._span_above(start, end)
            layer = layer.above
        return start, end

    def _span_above(self, start: int, end: int) -> tuple[int, int]:
        if self._runs is None:
            return self._whole
        here, starts, ends = self._runs
        first, last = bisect.bisect_right(here, start) - 1, bisect.bisect_right(here, end - 1) - 1
        return (starts[first] + (start - here[first] if ends[first] < 0 else 0),
                starts[last] + end - here[last] if ends[last] < 0 else ends[last])


def findings(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each secret that stands openly in ``text``."""
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= 6:
            yield "assign", match.start(), match.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with all matches decoded in place."""
    parts, runs, at, length = [], (array("q"), array("q"), array("q")), 0, 0

    def add(text: str, start: int, end: int) -> None:
        nonlocal length
        if text:
            parts.append(text)
            for column, value in zip(runs, (length, start, end)):
                column.append(value)
            length += len(text)

    for match in pattern.finditer(layer.text):
        plain = decode(match)
        if plain is not None:
            add(layer.text[at:match.start()], at, -1)
            add(plain, *match.span())
            at = match.end()
    if not at:
        return None
    add(layer.text[at:], at, -1)
    return Layer("".join(parts), layer, runs)


def _percent(match: re.Match) -> str | None:
    return _plain_text(binascii.unhexlify(match[0].replace("%", "")))


def _escape(match: re.Match) -> str | None:
    code = int(match[3]) if match[3] else int(match[1] or match[2] or match[4], 16)
    return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else None


def _plain_text(data: bytes) -> str | None:
    """``data`` as UTF-8 or, without control characters, as Latin-1."""
    try:
        return data.decode() or None
    except UnicodeDecodeError:
        text = data.decode("latin-1")
        return None if _CONTROLS.search(text) else text


def _texts(data: bytes) -> Iterator[str]:
    """The text in ``data``, or in pieces what it unfolds to."""
    for magic, start in ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj),
                         (b"BZh", bz2.BZ2Decompressor)):
        if data.startswith(magic):
            found = False
            for text in _unfolded(data, magic, start):
                found = True
                yield text
            if found:
                return
    if (text := _plain_text(data)) is not None:
        yield text
    else:  # raw deflate has no mark; other data rarely unfolds to a text without control characters
        text = next(_unfolded(data, None, lambda: zlib.decompressobj(-15)), "")
        if text and not _CONTROLS.search(text) and "\ufffd" not in text[:-1]:
            yield from _unfolded(data, None, lambda: zlib.decompressobj(-15))


def _unfolded(data: bytes, magic: bytes | None, start) -> Iterator[str]:
    """What compressed data unfolds to, in overlapping pieces."""
    decoder, text, fresh = codecs.getincrementaldecoder("utf-8")("replace"), "", 0
    for plain in _members(data, magic, start):
        text += decoder.decode(plain)
        fresh += len(plain)
        if fresh >= PIECE_BYTES:
            yield text
            text, fresh = text[-OVERLAP:], 0
    if fresh:
        yield text


def _members(data: bytes, magic: bytes | None, start) -> Iterator[bytes]:
    """Unfold one member after another; broken data as far as it goes."""
    while data:
        member = start()
        while not member.eof:
            try:
                plain = member.decompress(data, PIECE_BYTES)
            except (zlib.error, OSError):
                return
            data = getattr(member, "unconsumed_tail", b"")
            if not plain:
                break
            yield plain
        data = member.unused_data if member.eof else b""
        if magic is None or not data.startswith(magic):
            return


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text:
        for match in _PACKED_URL.finditer(layer.text):
            for text in _texts(urllib.parse.unquote_to_bytes(match[0])):
                yield Layer(text, layer, whole=match.span())
    for pattern, decode in ((_PERCENT, _percent), (_ESCAPE, _escape)):
        if (plain := _replaced(layer, pattern, decode)) is not None:
            yield plain
    for body, start, end in _base64_bodies(layer.text):
        body = body.rstrip("=").replace("-", "+").replace("_", "/")
        if len(body) % 4 != 1:
            for text in _texts(base64.b64decode(body + "=" * (-len(body) % 4))):
                yield Layer(text, layer, whole=(start, end))


def _base64_bodies(text: str) -> Iterator[tuple[str, int, int]]:
    """Base64 runs with their start and end: each line alone, and wrapped lines joined.

    Lines are wrapped where they are equally long; the last may be shorter. What
    follows the full lines may also be an ordinary word, so they are joined
    without it, too.
    """
    joined = 0
    for match in _BASE64.finditer(text):
        yield match[0], *match.span()
        if match.start() < joined:
            continue
        lines, end, width = [match[0]], match.end(), len(match[0])
        while not lines[-1].endswith("=") and (line := _NEXT_LINE.match(text, end)) and len(line[1]) <= width:
            if len(line[1]) < width or line[1].endswith("="):
                if len(lines) > 1:
                    yield "".join(lines), match.start(), end
                yield "".join(lines) + line[1], match.start(), line.end()
                break
            lines.append(line[1])
            end = joined = line.end()
        else:
            if len(lines) > 1:
                yield "".join(lines), match.start(), end


def scan(text: str) -> list[tuple[str, int, int, bool]]:
    """All secrets: kind, start, end and whether it was encoded; by start, then kind, then end."""
    found: dict[tuple[str, int, int], bool] = {}
    work, seen = [iter([Layer(text)])], set()
    while work:
        layer = next(work[-1], None)  # layers are unwrapped one at a time, so that few are held
        if layer is None:
            work.pop()
            continue
        key = (hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(),
               layer.span(0, len(layer.text)))
        if key in seen:  # reached over another order of decoding
            continue
        seen.add(key)
        for kind, start, end in findings(layer.text):
            found.setdefault((kind, *layer.span(start, end)), layer.above is not None)
        work.append(_unwrapped(layer))
    return [(*key, found[key]) for key in sorted(found, key=lambda k: (k[1], KINDS.index(k[0]), k[2]))]


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text, one row per document.

    Returns ``doc_id`` and ``secrets``, an array of ``kind, start, end, encoded``
    with positions in characters of the text, ends exclusive. It is empty for a
    clean, empty or null text. Repeated rows and null ids come back as they are.
    """
    rows = id_and_text(documents, id_col, text_col)
    names = ("kind", "start", "end", "encoded")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("encoded", pa.bool_())]))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [[dict(zip(names, secret)) for secret in scan(text.as_py())] for text in batch.column("text")]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "secrets": pa.array(found, kind)})

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                  "secrets array<struct<kind:string,start:long,end:long,encoded:boolean>>")
