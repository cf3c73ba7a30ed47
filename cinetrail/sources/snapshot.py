"""Snapshots of derived tables that later readers see whole or not at all.

Each write goes to a new version folder below the snapshot path; Spark's job
commit marks a finished folder with ``_SUCCESS``. Readers take the newest
committed version, so a failed or running write is never read. Older versions
stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinetrail.sources.files import create_empty, exists, list_dirs


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders, unfinished ones too, oldest first."""
    return [d for d in list_dirs(spark, path) if d.startswith("version=")]


def new_version(path: str) -> str:
    """A fresh folder name that sorts behind all earlier versions."""
    return f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def new_release(spark: SparkSession, path: str) -> Iterator[str]:
    """A new version folder for several outputs that belong together.

    It becomes the current version when the block ends; after an error readers
    keep the one before.
    """
    target = new_version(path)
    yield target
    create_empty(spark, f"{target}/_SUCCESS")


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of the snapshot at ``path``."""
    target = new_version(path)
    df.write.mode("errorifexists").parquet(target)
    return target


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None."""
    base = path.rstrip("/")
    for name in reversed(versions(spark, base)):
        if exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the snapshot at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot at {path}")
    return spark.read.parquet(version)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace the stored snapshot with ``df`` and return it read back."""
    write_snapshot(df, path)
    return read_snapshot(df.sparkSession, path)
