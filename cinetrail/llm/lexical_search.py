"""The best documents for each item of a query set, by exact lexical scores.

Documents are restricted to the terms of the items. Each task keeps them in
frequency-pattern trees: a document is the path of its terms, most frequent first,
so documents share the nodes of equal beginnings. A node knows the largest count of
every term and the smallest length factor below it, which bounds all scores in its
subtree. An item descends depth-first, best bound first, and leaves out what can't
enter its list any more. Lists of all tasks are merged by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.llm.common import id_and_text, map_batches, ship_package
from cinetrail.session import stage_table

LEAF = 64                # documents that are scored at once
TREE_TERMS = 1 << 20     # term entries after which a task starts a new tree
ITEM_BYTES = 8 << 20     # item text searched in one pass; more takes further passes
CHUNK = 1 << 20          # bytes of a long text that are split at once
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last among equals

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERMS = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
               for c in range(256))


def term_counts(text: bytes) -> Counter:
    """How often each term stands in a text; only A-Z are lowered."""
    text, counts, start = text.translate(_TERMS), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + CHUNK)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def saturation(counts: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What one unit of a term's weight is worth: rises with its count, falls with the document's length."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length_factor)


@dataclass
class Node:
    """Documents ``low`` to ``high`` of a tree, with bounds over all of them."""

    low: int
    high: int
    children: list[Node] = field(default_factory=list)
    terms: np.ndarray | None = None   # terms of any document below, ascending
    most: np.ndarray | None = None    # the largest count of each
    least_factor: int = 0
    least_id: int = 0


class DocumentTree:
    """Documents sorted by their term paths; ``terms`` are numbered by falling frequency."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        inner = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
        terms, counts = terms[inner], counts[inner]
        ends = np.cumsum(sizes)
        path = terms.astype(">u4").tobytes()
        edges = [0, *(4 * ends).tolist()]
        order = np.array(sorted(range(len(ids)), key=lambda i: (path[edges[i]:edges[i + 1]], ids[i])), np.int64)
        taken = _ranges((ends - sizes)[order], sizes[order])
        self.ids, self.factors, self.sizes = ids[order], factors[order], sizes[order]
        self.terms, self.counts = terms[taken], counts[taken]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.root = self._grow()

    def _grow(self) -> Node:
        root = Node(0, len(self.ids))
        nodes, waiting = [root], [(root, 0)]
        while waiting:
            node, depth = waiting.pop()
            for low, high, below in self._parts(node.low, node.high, depth):
                child = Node(low, high)
                node.children.append(child)
                nodes.append(child)
                if below is not None:
                    waiting.append((child, below))
        for node in reversed(nodes):  # children before their parents
            self._sum_up(node)
        return root

    def _parts(self, low: int, high: int, depth: int) -> list[tuple[int, int, int | None]]:
        """Split a node by the next term of its paths; parts of few documents are joined and not split again."""
        if high - low <= LEAF:
            return []
        while True:
            inside = self.sizes[low:high] > depth
            following = np.where(inside, self.terms[np.where(inside, self.starts[low:high] + depth, 0)], -1)
            if following[0] != following[-1]:
                break
            if following[0] == -1:  # equal paths
                return [(at, min(at + LEAF, high), None) for at in range(low, high, LEAF)]
            depth += 1
        edges = [low, *(np.flatnonzero(np.diff(following)) + low + 1).tolist(), high]
        parts: list[tuple[int, int, int | None]] = []
        for start, end in zip(edges, edges[1:]):
            if end - start > LEAF:
                parts.append((start, end, depth))
            elif parts and parts[-1][2] is None and end - parts[-1][0] <= LEAF:
                parts[-1] = (parts[-1][0], end, None)
            else:
                parts.append((start, end, None))
        return parts

    def _sum_up(self, node: Node) -> None:
        if node.children:
            terms = np.concatenate([c.terms for c in node.children])
            counts = np.concatenate([c.most for c in node.children])
            node.least_factor = min(c.least_factor for c in node.children)
            node.least_id = min(c.least_id for c in node.children)
        else:
            entries = self.entries(node)
            terms, counts = self.terms[entries], self.counts[entries]
            node.least_factor = int(self.factors[node.low:node.high].min())
            node.least_id = int(self.ids[node.low:node.high].min())
        order = np.argsort(terms, kind="stable")
        node.terms, first = np.unique(terms[order], return_index=True)
        node.most = np.maximum.reduceat(counts[order], first)

    def entries(self, node: Node) -> slice:
        """Where the terms of a node's documents stand."""
        return slice(self.starts[node.low], self.starts[node.high - 1] + self.sizes[node.high - 1])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ItemLists:
    """The best documents of each item so far, and the search that adds those of a tree."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int, k: int):
        self._sizes, self._terms, self._weights = sizes, terms, weights
        self._starts = np.cumsum(sizes) - sizes
        self._value = np.zeros(n_terms, np.int64)
        self._column = np.full(n_terms, -1, np.int64)
        self.scores = np.zeros((len(sizes), k), np.int64)  # zero: no document yet
        self.ids = np.full((len(sizes), k), np.iinfo(np.int64).min)

    def add(self, tree: DocumentTree) -> None:
        items = np.arange(len(self._sizes))
        stack = [(tree.root, items, self._bounds(tree.root, *self._query(items)))]
        while stack:
            node, items, bounds = stack.pop()
            last, last_id = self.scores[items, -1], self.ids[items, -1]
            items = items[(bounds > last) | ((bounds == last) & (node.least_id < last_id))]
            if not len(items):
                continue
            query = self._query(items)
            if node.children:
                branches = [(child, items, self._bounds(child, *query)) for child in node.children]
                stack += sorted(branches, key=lambda branch: int(branch[2].sum()))
            else:
                self._score(tree, node, items, *query)

    def _query(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms, weights and first entries of some items."""
        if len(items) == len(self._sizes):
            return self._terms, self._weights, self._starts
        sizes = self._sizes[items]
        entries = _ranges(self._starts[items], sizes)
        return self._terms[entries], self._weights[entries], np.cumsum(sizes) - sizes

    def _bounds(self, node: Node, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The highest score that any document of the node can have, for each item."""
        self._value[node.terms] = saturation(node.most, node.least_factor)
        bounds = np.add.reduceat(self._value[terms] * weights, starts)
        self._value[node.terms] = 0
        return bounds

    def _score(self, tree: DocumentTree, node: Node, items: np.ndarray, terms: np.ndarray, weights: np.ndarray,
               starts: np.ndarray) -> None:
        count = node.high - node.low
        entries, sizes = tree.entries(node), tree.sizes[node.low:node.high]
        rows = np.repeat(np.arange(count), sizes)
        worth = np.zeros((count, len(node.terms) + 1), np.int64)  # the last column, -1, is that of absent terms
        worth[rows, np.searchsorted(node.terms, tree.terms[entries])] = saturation(
            tree.counts[entries], tree.factors[node.low:node.high][rows])
        self._column[node.terms] = np.arange(len(node.terms))
        scores = np.add.reduceat(worth[:, self._column[terms]] * weights, starts, axis=1).T
        self._column[node.terms] = -1
        ids = tree.ids[node.low:node.high]
        last, last_id = self.scores[items, -1:], self.ids[items, -1:]
        better = ((scores > last) | ((scores == last) & (ids < last_id))).any(axis=1)
        items, scores = items[better], scores[better]
        scores = np.concatenate([self.scores[items], np.where(scores > 0, scores, -1)], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), count))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(scores, best, axis=1)
        self.ids[items] = np.take_along_axis(ids, best, axis=1)


def term_vectors(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of each text with at least one term; ``terms`` are places in the given list."""
    ship_package(documents.sparkSession)
    known = documents.sparkSession.sparkContext.broadcast({term: place for place, term in enumerate(terms)})

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        places, ids, lengths, found = known.value, [], [], []
        for row, text in enumerate(batch.column("text")):
            counts = term_counts(text.as_py())
            if counts:
                ids.append(row)
                lengths.append(counts.total())
                found.append({places[term]: counts[term] for term in counts.keys() & places.keys()})
        kind = pa.list_(pa.int32())
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(ids, pa.int64())),
                               "n_terms": pa.array(lengths, pa.int64()), "terms": pa.array([list(f) for f in found], kind),
                               "counts": pa.array([list(f.values()) for f in found], kind)})

    return map_batches(documents.withColumn("text", F.col("text").cast("binary")), run,
                       "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _search(documents: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task's share for each item."""
    spark = documents.sparkSession
    words = sorted(set().union(*(counts for _, counts in items)))
    vectors = stage_table(term_vectors(documents, words), "term-vectors")
    n_documents, length = vectors.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    frequency = np.zeros(len(words), np.int64)  # at most one row for each term of the items
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weight = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in frequency.tolist()]
    number = np.empty(len(words), np.int64)
    number[np.argsort(-frequency, kind="stable")] = np.arange(len(words))
    place = dict(zip(words, range(len(words))))
    sizes = np.array([len(counts) for _, counts in items])
    terms = np.array([number[place[term]] for _, counts in items for term in counts])
    weights = np.array([n * weight[place[term]] for _, counts in items for term, n in counts.items()])
    shared = spark.sparkContext.broadcast((np.array([n for n, _ in items]), sizes, terms, weights, number))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, sizes, terms, weights, number = shared.value
        lists = ItemLists(sizes, terms, weights, len(number), k)
        for held in _gathered(batches):
            table = pa.Table.from_batches(held).combine_chunks()
            columns = {name: table.column(name).combine_chunks() for name in ("doc_id", "n_terms", "terms", "counts")}
            lists.add(DocumentTree(
                columns["doc_id"].fill_null(NO_ID).to_numpy(),
                25 + 75 * columns["n_terms"].to_numpy() * n_documents // length,
                columns["terms"].value_lengths().to_numpy().astype(np.int64),
                number[columns["terms"].flatten().to_numpy()],
                columns["counts"].flatten().to_numpy().astype(np.int64)))
        item, place = np.nonzero(lists.scores > 0)
        ids = lists.ids[item, place]
        yield pa.record_batch({"item": pa.array(items[item]), "doc_id": pa.array(ids, mask=ids == NO_ID),
                               "score": pa.array(lists.scores[item, place])})

    return vectors.filter(F.size("terms") > 0).mapInArrow(run, "item long, doc_id long, score long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches, cut where needed, in groups of about ``TREE_TERMS`` term entries."""
    held, entries = [], 0
    for batch in batches:
        start = 0
        sums = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        while start < batch.num_rows:
            done = int(sums[start - 1]) if start else 0
            end = min(int(np.searchsorted(sums, done + TREE_TERMS - entries)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            entries += int(sums[end - 1]) - done
            start = end
            if entries >= TREE_TERMS:
                yield held
                held, entries = [], 0
    if held:
        yield held


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item, from all documents.

    A document scores, for each term of the item, the term's rarity times a measure
    that rises with its count and falls with the document's length; all in whole
    numbers. Equal scores go by ascending id, null ids last. Only scores above zero count,
    so null and empty texts, and items without a known term, have no rows. Each item
    row has a list of its own, repeated rows too; repeated documents are ranked one by one.
    Ids of documents are integers.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``.
    """
    spark = documents.sparkSession
    rows = id_and_text(documents, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    asked = id_and_text(items, item_col, item_text_col).select(
        F.col("doc_id").alias("item_id"), F.col("text").cast("binary").alias("text"))
    asked = stage_table(asked.withColumn("item", F.monotonically_increasing_id()), "search-items")
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for part in range(passes):
        block = asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == part)
        queries = [(row.item, counts) for row in block.toLocalIterator() if (counts := term_counts(bytes(row.text)))]
        if queries:
            found = found.union(_search(rows, queries, k))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
