"""File-system helpers over the Hadoop FileSystem of the session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; fails if there is one."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path``, or the files with data directly in that folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    found = [s.getPath() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(f.toString() for f in found if fs.getFileStatus(hpath).isFile() or f.getName()[0] not in "._")


@contextmanager
def replaced_file(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder in which Spark writes one part file, which then takes the place of the file at ``path``.

    The change is a single rename, so readers find either the old or the new file.
    After an error the old one stays. The folder lies beside the file and goes at the end.
    """
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}-{uuid.uuid4().hex}")
    try:
        yield staging.toString()
        parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise ValueError(f"{len(parts)} part files were written for {path}")
        options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(parts[0], fs.makeQualified(hpath), options)
    finally:
        fs.delete(staging, True)
