"""Conversions from raw event rows to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.functions.columns import epoch_to_utc, rating_decimal


def ratings_from_raw(raw: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` from raw rating events.

    The rating becomes decimal(2,1), rounded half away from zero, and null
    when it does not fit; epoch seconds become a zoneless UTC timestamp.
    """
    return raw.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                      rating_decimal("rating").alias("rating"), epoch_to_utc("timestamp").alias("rated_at"))


def user_tags_from_raw(raw: DataFrame) -> DataFrame:
    """``user_id, movie_id, tag_text, tagged_at``; the tag text is untouched."""
    return raw.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"),
                      F.col("tag").alias("tag_text"), epoch_to_utc("timestamp").alias("tagged_at"))
