"""Constraint audits of the nine tables.

Files carry no keys, so each declared constraint becomes a query returning its
violations: required values, primary and unique keys, references between
tables and value domains. A null key never collides, and a null reference
passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetrail.functions.columns import rating_decimal

# Columns that may be null; every other column of the nine tables is required.
NULLABLE = {("ratings", "userId"), ("ratings", "movieId"), ("movies", "release_year"),
            ("movie_links", "imdb_id"), ("movie_links", "tmdb_id")}

# Primary and unique keys per table.
KEYS = {
    "users": [["user_id"]],
    "movies": [["movie_id"]],
    "genres": [["genre_id"], ["genre_name"]],
    "movie_genres": [["movie_id", "genre_id"]],
    "movie_links": [["movie_id"], ["imdb_id"]],
    "genome_tags": [["tag_id"]],
    "genome_scores": [["movie_id", "tag_id"]],
    "user_tags": [["userId", "movieId", "tag", "timestamp"]],
}

# References: (child table, child column, parent table, parent column).
REFERENCES = [
    ("movie_genres", "movie_id", "movies", "movie_id"),
    ("movie_links", "movie_id", "movies", "movie_id"),
    ("genome_scores", "movie_id", "movies", "movie_id"),
    ("ratings", "movieId", "movies", "movie_id"),
    ("user_tags", "movieId", "movies", "movie_id"),
    ("ratings", "userId", "users", "user_id"),
    ("user_tags", "userId", "users", "user_id"),
    ("movie_genres", "genre_id", "genres", "genre_id"),
    ("genome_scores", "tag_id", "genome_tags", "tag_id"),
]


def _year_not_integer(c: Column) -> Column:
    return c.isNotNull() & ~F.trim(c).rlike(r"^[+-]?[0-9]+$")


def domain_rules() -> list[tuple[str, str, Column]]:
    """Value domains as (table, rule, violation predicate)."""
    return [
        ("genome_scores", "relevance_range",
         F.col("relevance").isNotNull() & ~F.col("relevance").between(F.lit(0.0), F.lit(1.0))),
        ("ratings", "rating_fits", F.col("rating").isNotNull() & rating_decimal(F.col("rating")).isNull()),
        ("movies", "year_integer", _year_not_integer(F.col("release_year"))),
    ]


def required_columns(name: str, df: DataFrame) -> list[str]:
    return [c for c in df.columns if (name, c) not in NULLABLE]


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n``: null counts of required columns, where n > 0.

    One aggregation pass per table; empty strings are not null.
    """
    parts = []
    for name, df in tables.items():
        cols = required_columns(name, df)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n")) for c in cols]))))
    return reduce(DataFrame.unionByName, parts).filter(F.col("n") > 0)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_columns, key_value, n`` for key values held by 2+ rows.

    Exact repeats count; rows with a null in the key never collide. Counts
    are combined map-side, so a heavily repeated key costs one row per task.
    """
    parts = []
    for name, keysets in KEYS.items():
        if name not in tables:
            continue
        for key in keysets:
            df = tables[name]
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
            parts.append(df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                         .filter(F.col("n") > 1)
                         .select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                                 value.alias("key_value"), F.col("n").cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, value, n``: child values with no parent row."""
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(pcol).alias(ccol)).filter(F.col(ccol).isNotNull()).distinct()
        # Count per value first, so the anti join sees each value once.
        parts.append(tables[child].select(ccol).filter(F.col(ccol).isNotNull())
                     .groupBy(ccol).agg(F.count(F.lit(1)).alias("n"))
                     .join(keys, ccol, "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"),
                             F.col(ccol).cast("long").alias("value"), F.col("n").cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, n``: rows outside declared domains, per rule with n > 0."""
    parts = [tables[t].agg(F.count_if(pred).cast("long").alias("n"))
             .select(F.lit(t).alias("table_name"), F.lit(rule).alias("rule"), "n")
             for t, rule, pred in domain_rules() if t in tables]
    return reduce(DataFrame.unionByName, parts).filter(F.col("n") > 0)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``t, n``: one labelled row count per table."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(name).alias("t"), "n")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Cascading references: deleting a parent row removes these children.
CASCADES = [
    ("movie_genres", "movie_id", "movies", "movie_id"),
    ("movie_links", "movie_id", "movies", "movie_id"),
    ("genome_scores", "movie_id", "movies", "movie_id"),
    ("user_tags", "movieId", "movies", "movie_id"),
    ("user_tags", "userId", "users", "user_id"),
    ("genome_scores", "tag_id", "genome_tags", "tag_id"),
]

# Non-cascading references: a remaining child row blocks the parent's deletion.
BLOCKERS = [
    ("ratings", "userId", "users", "user_id"),
    ("ratings", "movieId", "movies", "movie_id"),
    ("movie_genres", "genre_id", "genres", "genre_id"),
]


class DeleteRefused(Exception):
    """A deletion would leave rows that refer to a deleted parent."""


def cascade_delete(tables: dict[str, DataFrame], parent: str, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete parent rows whose key is in ``keys`` and every cascading child.

    ``keys`` has one column, the parent's key. Raises ``DeleteRefused`` and
    changes nothing when a non-cascading child (ratings, or movie genres of a
    genre) still refers to a deleted parent row. Returns the reduced tables.
    """
    pcol = {"movies": "movie_id", "users": "user_id", "genres": "genre_id", "genome_tags": "tag_id"}[parent]
    doomed = keys.toDF(pcol).distinct()
    for child, ccol, par, _ in BLOCKERS:
        if par != parent or child not in tables:
            continue
        blocker = tables[child].join(doomed.withColumnRenamed(pcol, ccol), ccol, "left_semi")
        if blocker.limit(1).count() > 0:
            raise DeleteRefused(f"{child}.{ccol} still refers to deleted {parent} rows")
    out = dict(tables)
    out[parent] = tables[parent].join(doomed, pcol, "left_anti")
    for child, ccol, par, _ in CASCADES:
        if par == parent and child in out:
            out[child] = out[child].join(doomed.withColumnRenamed(pcol, ccol), ccol, "left_anti")
    return out
