"""Conversations as training text with a loss mask.

A finite-state machine over the roles checks the order of turns and emits, from a
declarative template, text segments that each carry a loss flag. Rows are sorted
by conversation and turn and pass through as a stream, so a conversation of any
length takes constant memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.llm.common import ship_package

START = "start"


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles to learn from, and the roles that may follow each role."""

    before: str = "<|im_start|>"
    after: str = "<|im_end|>\n"
    loss_roles: frozenset = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        START: {"system", "user"}, "system": {"user"}, "user": {"assistant"},
        "assistant": {"user", "tool"}, "tool": {"assistant", "tool"}})


def escape(text: str) -> str:
    """Break up every control string: a backslash more stands inside each ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turn_segments(template: Template, role: str, text: str) -> list[tuple[str, bool]]:
    """The segments of one turn with their loss flags; a role's line breaks are escaped too."""
    head = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return [(f"{template.before}{head}\n", False), (escape(text), role in template.loss_roles),
            (template.after, False)]


def read_turn(template: Template, formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    head, _, text = formatted[len(template.before):len(formatted) - len(template.after)].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(text)


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows, one result row per turn.

    Turns follow in ``turn`` order; ties follow by role and text, and repeated rows
    are turns of their own. Null roles and texts count as empty, null turns come
    last, and rows without conversation id form one conversation.

    Returns ``conv_id, position`` (from 0), ``segments`` (an array of ``text, loss``) and
    ``in_order``: whether the role may stand here. Partitions hold whole conversations
    in order.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), START, 0
        for batch in batches:
            ids, places, segments, in_order = batch.column("conv_id"), [], [], []
            for conv, role, text in zip(ids.to_pylist(), *(batch.column(c).to_pylist() for c in ("role", "text"))):
                if conv != current:
                    current, state, position = conv, START, 0
                places.append(position)
                in_order.append(role in template.follows.get(state, ()))
                segments.append([{"text": t, "loss": f} for t, f in turn_segments(template, role, text)])
                state, position = role, position + 1
            yield pa.record_batch({"conv_id": ids, "position": pa.array(places, pa.int64()),
                                   "segments": pa.array(segments, segment), "in_order": pa.array(in_order, pa.bool_())})

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, position long, segments array<struct<text:string,loss:boolean>>, "
                                "in_order boolean")


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Takes the result of ``format_conversations`` as it is partitioned and sorted.
    Returns ``conv_id, n_turns, turns_sha256`` (role and text, each with a line feed),
    ``loss_chars, loss_sha256`` (all text under the loss mask), ``formatted_chars`` and
    ``valid``: whether all turns are in order.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid")
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.select(["conv_id", "position", "segments", "in_order"]).to_pylist():
                if row["position"] == 0:
                    if current:
                        done.append(current)
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in row["segments"])
                current[1] += 1
                current[2].update("".join(f"{part}\n" for part in read_turn(template, whole)).encode())
                for segment in row["segments"]:
                    if segment["loss"]:
                        plain = unescape(segment["text"])
                        current[3] += len(plain)
                        current[4].update(plain.encode())
                current[5] += len(whole)
                current[6] &= row["in_order"]
            if done:
                yield result(done, batch.schema.field("conv_id").type)
        if current:
            yield result([current], batch.schema.field("conv_id").type)

    def result(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
        types = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
        columns = zip(*[[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in rows])
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))

    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, valid boolean")
