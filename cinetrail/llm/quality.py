"""Text quality by a small byte-level convolutional network in numpy.

Learned filters slide over overlapping eight-byte chunks of the whole text; the
strongest response of each filter and one measure of short-range repetition are
combined into a probability. Only raw bytes go in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetrail.llm.common import ship_package

WIDTH = 8            # bytes that a filter sees
STRIDE = 4           # so that neighbouring chunks overlap by half
FILTERS = 16
LAGS = range(2, 65)  # distances in bytes at which text may repeat itself
SPAN = 32            # bytes over which a repetition is measured
# Stands between texts: longer than every lag and without a repetition of its own.
GUARD = np.arange(96, dtype=np.uint8) + 160
SLICE_BYTES = 2 << 20
# Bounds of the training sample: rows of each label, and bytes of one text.
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 20_000


@dataclass
class QualityModel:
    """Filters that respond to signs of bad text, and how repetition and their absence count.

    Every positive peak response lowers the score, so a short text is not
    suspect for holding few chunks.
    """

    tables: np.ndarray   # response of each filter to each byte value in each place: WIDTH x 256 x FILTERS
    weights: np.ndarray  # of the repetition, and a constant

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text; an empty text has no response at all."""
        scores = [self._predict(part) for part in _slices(texts)]
        return np.concatenate(scores) if scores else np.zeros(0)

    def _predict(self, texts: list[bytes]) -> np.ndarray:
        chunks, first, repeats = _layout(texts)
        responses = _responses(self.tables, chunks)
        peaks = np.zeros((len(texts), FILTERS), np.float32)
        filled = np.diff(first) > 0
        if filled.any():
            peaks[filled] = np.maximum.reduceat(responses, first[:-1][filled], axis=0)
        return _probability(peaks, repeats, self.weights)


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, held = [], 0
    for text in texts:
        if part and held + len(text) > SLICE_BYTES:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping chunks of all texts, each text's first chunk, and its repetition."""
    guard = GUARD.tobytes()
    padded = [text + guard[:len(guard) - len(text) % WIDTH] for text in texts]
    data = np.frombuffer(guard + b"".join(padded), np.uint8)
    starts = len(guard) + np.concatenate(([0], np.cumsum([len(p) for p in padded], dtype=np.int64)))
    sizes = np.array([len(text) for text in texts], np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[::STRIDE]
    counts = -(-sizes // STRIDE)
    inside = np.zeros(len(windows) + 1, np.int8)
    np.add.at(inside, starts[:-1] // STRIDE, 1)
    np.add.at(inside, starts[:-1] // STRIDE + counts, -1)
    chunks = windows[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    return chunks, np.concatenate(([0], np.cumsum(counts))), _repetition(data, starts, sizes)


def _repetition(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Largest share of a span of each text that equals the bytes one fixed lag before.

    Ordinary text repeats under half of any span; shares 0 to 1 come back as -4 to 4.
    """
    best = np.zeros(len(data) // WIDTH, np.uint8)
    same = np.zeros(len(data), np.uint8)
    for lag in LAGS:
        np.equal(data[lag:], data[:-lag], out=same[lag:].view(bool))
        same[:lag] = 0
        eights = np.bitwise_count(same.view(np.uint64))
        spans = eights.copy()
        for i in range(1, SPAN // WIDTH):
            spans[:-i] += eights[i:]
        np.maximum(best, spans, out=best)
    result = np.zeros(len(sizes), np.float32)
    filled = sizes > 0
    if filled.any():
        edges = np.stack((starts[:-1], starts[:-1] + sizes + WIDTH - 1), axis=1)[filled] // WIDTH
        result[filled] = np.maximum.reduceat(np.append(best, 0), edges.ravel())[::2] / SPAN
    return 8 * result - 4


def _responses(tables: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    total = tables[0][chunks[:, 0]]
    for place in range(1, WIDTH):
        total += tables[place][chunks[:, place]]
    return total


def _probability(peaks: np.ndarray, repeats: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logit = weights[1] + repeats * weights[0] - np.maximum(peaks, 0).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def fit(texts: list[bytes], good: np.ndarray, epochs: int = 10, batch: int = 50, rate: float = 0.02,
        seed: int = 7) -> QualityModel:
    """Train on texts and their labels (1 good, 0 bad) by Adam on the mean log loss.

    With one label or none the model gives a constant 0.5.
    """
    rng = np.random.default_rng(seed)
    tables = rng.normal(0, 0.05, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights = np.zeros(2, np.float32)
    filled = np.flatnonzero([len(text) > 0 for text in texts])
    good = np.asarray(good, np.float32)
    if not 0 < good[filled].sum() < len(filled):
        return QualityModel(np.zeros_like(tables), weights)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (tables, weights)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(filled)
        for rows in np.array_split(order, -(-len(order) // batch)):
            step += 1
            slopes = _slopes([texts[i] for i in rows], good[rows], tables, weights)
            for value, slope, (mean, square), speed in zip((tables, weights), slopes, moments, (1, 5)):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value -= speed * rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return QualityModel(tables, weights)


def _slopes(texts: list[bytes], good: np.ndarray, tables: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss for the filter tables and the weights."""
    chunks, first, repeats = _layout(texts)
    responses = _responses(tables, chunks)
    at = np.stack([a + responses[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:])])
    peaks = np.take_along_axis(responses, at, axis=0)
    error = ((_probability(peaks, repeats, weights) - good) / len(good)).astype(np.float32)
    back = np.where(peaks > 0, -error[:, None], 0)  # reaches each filter's strongest chunk only
    slope = np.zeros_like(tables)
    for place in range(WIDTH):
        np.add.at(slope[place], (chunks[at, place], np.arange(FILTERS)[None, :]), back)
    return [slope, np.array([error @ repeats, error.sum()], np.float32)]


def is_held_out(id_column: Column) -> Column:
    """The third of all ids that training never sees."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                        text_col: str = "text", sample_rows: int = SAMPLE_ROWS,
                        sample_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled texts of each label.

    The sample is the labelled rows with the smallest id hashes, without held-out
    ids, null ids, null labels, or texts over ``sample_bytes`` bytes.
    """
    usable = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).filter(
        F.col("_id").isNotNull() & ~is_held_out(F.col("_id")))
    chosen = [usable.filter(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
              for value in (0, 1)]
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    rows = (texts.filter(F.octet_length("_text") <= sample_bytes)
            .join(F.broadcast(chosen[0].union(chosen[1])), "_id").orderBy(F.xxhash64("_id"), "_id", "_text").collect())
    return fit([bytes(r["_text"]) for r in rows], np.array([r["_label"] for r in rows]))


def quality_score(documents: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Probability of good quality of each whole text; a null text scores as an empty one."""
    ship_package(documents.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict([bytes(text) for text in texts]))

    return score(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def scored_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Train on the labels and score all documents.

    Returns ``doc_id, held_out, score, predicted`` for every row, repeated rows
    and null ids included; an empty table gives an empty result.
    """
    score = quality_score(documents, train_quality_model(documents, labels, "quality", id_col, text_col), text_col)
    return documents.select(F.col(id_col).alias("doc_id"), is_held_out(F.col(id_col)).alias("held_out"),
                            score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
