"""Schemas of the raw input tables and of the typed tables the loader writes.

Raw tables arrive as delivered: ratings and user tags keep their camel-case
columns and epoch-second times. Typed tables use snake-case ids, a one-decimal
rating and zoneless UTC timestamps.
"""

from pyspark.sql.types import (DecimalType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS = {
    "users": _schema(("user_id", LongType())),
    "movies": _schema(("movie_id", LongType()), ("title", StringType()), ("release_year", StringType())),
    "genres": _schema(("genre_id", LongType()), ("genre_name", StringType())),
    "movie_genres": _schema(("movie_id", LongType()), ("genre_id", LongType())),
    "movie_links": _schema(("movie_id", LongType()), ("imdb_id", LongType()), ("tmdb_id", LongType())),
    "genome_tags": _schema(("tag_id", LongType()), ("tag_name", StringType())),
    "genome_scores": _schema(("movie_id", LongType()), ("tag_id", LongType()), ("relevance", FloatType())),
    "ratings": _schema(("userId", LongType()), ("movieId", LongType()), ("rating", DoubleType()),
                       ("timestamp", LongType())),
    "user_tags": _schema(("userId", LongType()), ("movieId", LongType()), ("tag", StringType()),
                         ("timestamp", LongType())),
}

# The nine tables, parents before children (the order a loader checks them).
TABLE_ORDER = ("users", "movies", "genres", "genome_tags", "movie_genres", "movie_links",
               "genome_scores", "ratings", "user_tags")

RATING_TYPE = DecimalType(2, 1)

TYPED_SCHEMAS = {
    "users": _schema(("user_id", LongType())),
    "movies": _schema(("movie_id", LongType()), ("title", StringType()), ("release_year", IntegerType())),
    "genres": RAW_SCHEMAS["genres"],
    "movie_genres": RAW_SCHEMAS["movie_genres"],
    "movie_links": RAW_SCHEMAS["movie_links"],
    "genome_tags": RAW_SCHEMAS["genome_tags"],
    "genome_scores": _schema(("genome_score_id", LongType()), ("movie_id", LongType()), ("tag_id", LongType()),
                             ("relevance", FloatType())),
    "ratings": _schema(("rating_id", LongType()), ("user_id", LongType()), ("movie_id", LongType()),
                       ("rating", RATING_TYPE), ("rated_at", TimestampNTZType())),
    "user_tags": _schema(("user_tag_id", LongType()), ("user_id", LongType()), ("movie_id", LongType()),
                         ("tag_text", StringType()), ("tagged_at", TimestampNTZType())),
}
