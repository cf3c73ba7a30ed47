"""How movies were rated before and after half stars were introduced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2003-02-18 00:00:00 UTC in epoch seconds: from here on ratings have half stars.
HALF_STARS_FROM = 1045526400


def rating_scale_shift(ratings: DataFrame, switch: int = HALF_STARS_FROM) -> DataFrame:
    """Count and mean of each movie's raw ratings on both sides of ``switch``.

    Takes every stored rating as it is; a mean without ratings is null.
    Returns ``movie_id, n_before, mean_before, n_after, mean_after``.
    """
    rated = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    before = F.when(F.col("timestamp") < switch, F.col("rating"))
    after = F.when(F.col("timestamp") >= switch, F.col("rating"))
    return rated.groupBy(F.col("movieId").alias("movie_id")).agg(
        F.count(before).alias("n_before"), F.avg(before).alias("mean_before"),
        F.count(after).alias("n_after"), F.avg(after).alias("mean_after"))


# DuckDB statement for the same result.
RATING_SCALE_SHIFT_SQL = """
SELECT movieId AS movie_id,
       count(*) FILTER ("timestamp" < 1045526400) AS n_before, avg(rating) FILTER ("timestamp" < 1045526400) AS mean_before,
       count(*) FILTER ("timestamp" >= 1045526400) AS n_after, avg(rating) FILTER ("timestamp" >= 1045526400) AS mean_after
FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId
"""
