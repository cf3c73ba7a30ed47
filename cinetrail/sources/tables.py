"""Read the raw input tables from a folder of Parquet or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetrail.schemas import RAW_SCHEMAS, TABLE_ORDER
from cinetrail.sources.csv_io import read_table_csv
from cinetrail.sources.files import exists

# Tables whose text may hold line breaks; the others can be read in splits.
TEXT_TABLES = ("movies", "genres", "genome_tags", "user_tags")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``<folder>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All nine raw tables keyed by name."""
    return {name: read_raw(spark, folder, name) for name in TABLE_ORDER}


def read_all_csv(spark: SparkSession, folder: str, sep: str = ",", encoding: str = "UTF-8") -> dict[str, DataFrame]:
    """All nine raw tables from ``<folder>/<name>.csv``; fails if one is missing."""
    paths = {name: f"{folder.rstrip('/')}/{name}.csv" for name in TABLE_ORDER}
    missing = [path for path in paths.values() if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(", ".join(missing))
    return {name: read_table_csv(spark, path, RAW_SCHEMAS[name], sep, name in TEXT_TABLES, encoding)
            for name, path in paths.items()}
