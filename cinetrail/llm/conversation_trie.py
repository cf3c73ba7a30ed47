"""The prefix trie of all conversations, with what a cache of shared beginnings would save.

Turns become fixed-size ids before anything is shuffled. Each task keeps a burst trie:
a head leads by next turn to a further head or to a container of the suffixes behind it,
and a container that grows too large bursts into a head by its next turn. At the end
the containers are sorted and swept into nodes. Equal beginnings in different tasks
have equal node ids, under which Spark adds them up, so one very common conversation
counts as one path in each task. A second sweep sums values up each task's share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetrail.llm.common import ship_package
from cinetrail.session import stage_table

ID_BYTES = 16
TURN_BYTES = 20             # a turn's id and its number of words
CONTAINER = 256             # suffixes in a container before it bursts
TRIE_TURNS = 1_000_000      # turns after which a task starts a new trie
ROOT = bytes(ID_BYTES)
IDS_IN_LINE = 10_000        # conversation ids joined at once for a digest
SPACE = r"[^\x20\x09-\x0D]+"


def _turn(role: Column, text: Column) -> Column:
    """Id of a turn's role and text, followed by the number of words."""
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    words = F.unhex(F.lpad(F.hex(F.regexp_count(text, F.lit(SPACE))), 2 * (TURN_BYTES - ID_BYTES), "0"))
    return F.concat(F.substring(F.unhex(F.sha2(whole, 256)), 1, ID_BYTES), words)


class BurstTrie:
    """Conversations as paths of turns. A head maps each next turn to a head or to a container."""

    def __init__(self):
        self.root = ({}, [])  # what follows, and the conversations that end here
        self.turns = 0

    def add(self, path: bytes, conversation: int) -> None:
        self.turns += len(path) // TURN_BYTES + 1
        (below, ends), at = self.root, 0
        while turn := path[at:at + TURN_BYTES]:
            at += TURN_BYTES
            child = below.setdefault(turn, [])
            if isinstance(child, list):
                child.append((path[at:], conversation))
                if len(child) > CONTAINER:
                    below[turn] = self._burst(child)
                return
            below, ends = child
        ends.append(conversation)

    @staticmethod
    def _burst(container: list[tuple[bytes, int]]) -> tuple[dict, list]:
        below, ends = {}, []
        for suffix, conversation in container:
            if suffix:
                below.setdefault(suffix[:TURN_BYTES], []).append((suffix[TURN_BYTES:], conversation))
            else:
                ends.append(conversation)
        return below, ends

    def nodes(self) -> Nodes:
        """All nodes, each before those below it."""
        nodes = Nodes()
        waiting = [(-1, ROOT, self.root)]
        while waiting:
            parent, turn, child = waiting.pop()
            node = nodes.add(parent, turn)
            if isinstance(child, list):
                self._sweep(nodes, node, child)
            else:
                nodes.ends[node] = child[1]
                waiting += [(node, following, rest) for following, rest in child[0].items()]
        nodes.count_up()
        return nodes

    @staticmethod
    def _sweep(nodes: Nodes, top: int, container: list[tuple[bytes, int]]) -> None:
        path, previous = [top], b""
        for suffix, conversation in sorted(container):
            shared, most = 0, min(len(previous), len(suffix))
            while shared < most and previous[shared:shared + TURN_BYTES] == suffix[shared:shared + TURN_BYTES]:
                shared += TURN_BYTES
            del path[shared // TURN_BYTES + 1:]
            for at in range(shared, len(suffix), TURN_BYTES):
                path.append(nodes.add(path[-1], suffix[at:at + TURN_BYTES]))
            nodes.ends[path[-1]].append(conversation)
            previous = suffix


class Nodes:
    """Columns of a trie's nodes; a node's id follows from the turns that lead to it."""

    def __init__(self):
        self.above: list[int] = []
        self.depth: list[int] = []
        self.node: list[bytes] = []
        self.words: list[int] = []
        self.ends: list[list[int]] = []
        self.count: list[int] = []
        self.least: list[int] = []

    def add(self, parent: int, turn: bytes) -> int:
        self.above.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.node.append(hashlib.blake2b(self.node[parent] + turn, digest_size=ID_BYTES).digest() if parent >= 0 else ROOT)
        self.words.append(int.from_bytes(turn[ID_BYTES:], "big"))
        self.ends.append([])
        return len(self.node) - 1

    def count_up(self) -> None:
        """Number and smallest id of the conversations through each node."""
        self.count = list(map(len, self.ends))
        self.least = [min(ends, default=None) for ends in self.ends]
        for node in range(len(self.above) - 1, 0, -1):
            parent = self.above[node]
            self.count[parent] += self.count[node]
            if self.least[parent] is None or self.least[node] < self.least[parent]:
                self.least[parent] = self.least[node]

    def batches(self, trie: int, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(self.node), rows):
            part = slice(low, low + rows)
            parents = [self.node[p] if p >= 0 else None for p in self.above[part]]
            yield pa.record_batch({
                "trie": pa.array([trie] * len(parents), pa.int64()),
                "place": pa.array(range(low, low + len(parents)), pa.int64()),
                "depth": pa.array(self.depth[part], pa.int64()), "node": pa.array(self.node[part], pa.binary()),
                "parent": pa.array(parents, pa.binary()), "words": pa.array(self.words[part], pa.int64()),
                "n_convs": pa.array(self.count[part], pa.int64()), "conv_id": pa.array(self.least[part], pa.int64()),
                "ends": pa.array(self.ends[part], pa.list_(pa.int64()))})


def _trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the conversations of a task, whose turns come in order; a null turn adds nothing."""
    number = TaskContext.get().partitionId() << 32
    trie, current, path = BurstTrie(), None, []
    for batch in batches:
        for conversation, turn in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn"))):
            if conversation != current:
                if current is not None:
                    trie.add(b"".join(path), current)
                    if trie.turns > TRIE_TURNS:
                        yield from trie.nodes().batches(number)
                        trie, number = BurstTrie(), number + 1
                current, path = conversation, []
            if turn is not None:
                path.append(turn)
    if current is not None:
        trie.add(b"".join(path), current)
        yield from trie.nodes().batches(number)


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the values of each node and all below it, from nodes in trie order."""
    path: list[list] = []  # open nodes: depth, node, id, id of the parent, leaves, saved tokens
    done: list[list] = []

    def close(depth: int) -> None:
        while path and path[-1][0] >= depth:
            done.append(node := path.pop())
            if path:
                path[-1][4] += node[4]
                path[-1][5] += node[5]

    def result() -> pa.RecordBatch:
        columns = [list(column) for column in zip(*done)][1:] or [[]] * 5
        done.clear()
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["node", "least", "parent_conv_id", "n_leaves", "saved_tokens"])

    for batch in batches:
        for depth, node, least, leaves, saved in zip(*(batch.column(name).to_pylist() for name in (
                "depth", "node", "least", "leaves", "saved"))):
            close(depth)
            path.append([depth, node, least, path[-1][2] if path else None, leaves, saved])
        yield result()
    close(0)
    yield result()


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of ``node, id`` rows: the ids ascending, joined by commas.

    Joined in lines over many tasks first, since a node may end a third of all
    conversations; the digest itself then reads these lines as a stream.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids, low = batch.column("node").to_pylist(), batch.column("id").to_pylist(), 0
            found = []
            for at in range(1, len(ids) + 1):
                if at == len(ids) or nodes[at] != nodes[low] or at - low == IDS_IN_LINE:
                    found.append((nodes[low], ids[low], ",".join(map(str, ids[low:at]))))
                    low = at
            if found:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), (pa.binary(), pa.int64(), pa.string()))],
                                      names=["node", "first", "line"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, line in zip(batch.column("node").to_pylist(), batch.column("line").to_pylist()):
                if node != current:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256(line.encode())
                else:
                    digest.update(b"," + line.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if current is not None:
            yield pa.record_batch({"node": [current], "ends_sha256": [digest.hexdigest()]})

    ordered = ends.repartitionByRange("node", "id").sortWithinPartitions("node", "id")
    joined = ordered.mapInArrow(lines, "node binary, first long, line string")
    return (joined.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digests, "node binary, ends_sha256 string"))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` holds ``conv_id, turn, role, text``; turns follow by ``turn``, nulls first, ties
    by a digest of their content. Null roles and texts count as empty; repeated rows are
    turns of their own. ``members`` may list further ``conv_id`` values of
    conversations that have no turns. Ids are integers; rows without one are left out. No
    conversation at all gives an empty result. One conversation's turns, at 20 bytes each,
    must fit a task.

    Returns ``conv_id``, the smallest id among the conversations with that beginning,
    and ``depth``, its number of turns, which together name the node; further
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of its subtree),
    ``saved_tokens`` (words that needn't be computed again in its subtree if every
    shared turn is computed once) and ``ends_sha256`` (digest of the ids that end here).
    """
    ship_package(turns.sparkSession)
    text = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("real"), F.col("turn").alias("at"), _turn(*text).alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long"), F.lit(0).alias("real")).distinct(),
                                allowMissingColumns=True)
    rows = (rows.filter(F.col("conv_id").isNotNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "real", F.asc_nulls_first("at"), "turn"))
    parts = stage_table(rows.mapInArrow(
        _trie_nodes, "trie long, place long, depth long, node binary, parent binary, words long, n_convs long, "
                     "conv_id long, ends array<long>"), "trie-parts")

    # Every task may know a node; the trie with the smallest number adds its value to those above.
    merged = stage_table(parts.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("trie").alias("owner")), "trie-nodes")
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = merged.drop("parent").join(children, "node", "left").fillna(0, ["n_children"])
    owned = F.col("trie") == F.col("owner")
    valued = parts.select("trie", "place", "node").join(nodes, "node").select(
        "trie", "place", "depth", "node", F.col("conv_id").alias("least"),
        F.when(owned & (F.col("n_children") == 0), 1).otherwise(0).cast("long").alias("leaves"),
        F.when(owned, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved"))
    sums = (valued.repartition("trie").sortWithinPartitions("trie", "place")
            .mapInArrow(_subtree_sums, "node binary, least long, parent_conv_id long, n_leaves long, saved_tokens long")
            .groupBy("node").agg(F.min("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"),
                                 F.sum("saved_tokens").alias("saved_tokens")))
    ends = _end_digests(parts.select("node", F.explode("ends").alias("id")))
    return (nodes.join(sums, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
