"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package where only the driver has it.

    Zips the package once per application and hands it to Spark, which
    copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.join(tempfile.mkdtemp(prefix="package-"), "cinetrail_package")
    spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package),
                                                     os.path.basename(package)))
    _shipped.add(app)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text`` with a null text read as empty; other columns are left out."""
    return table.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(table: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``table``; it yields result batches."""
    ship_package(table.sparkSession)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return table.mapInArrow(run, schema)


def slices_by_size(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each, so that memory follows the range, not the batch."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > most_bytes:
            yield start, row
            start, held = row, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)
