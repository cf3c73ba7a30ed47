"""Approximate per-movie statistics with bounded memory per group.

Both use mergeable sketches that Spark combines map-side, so a very popular
movie costs one small sketch per task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.operators.history import rating_events


def approx_users_per_movie(ratings: DataFrame, log_size: int = 14) -> DataFrame:
    """``movie_id, approx_users``: estimated distinct non-null users per movie.

    A HyperLogLog sketch with ``2 ** log_size`` registers (0.8% standard error by
    default), which keeps single hashes and so stays exact for small counts. A movie rated only by the null user estimates 0.
    """
    events = rating_events(ratings).filter(F.col("movie_id").isNotNull())
    return (events.groupBy("movie_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_size))), F.lit(0))
                 .cast("double").alias("approx_users")))


def approx_rating_median_per_movie(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``movie_id, median_rating``: an approximate median of non-null ratings.

    A Greenwald-Khanna summary returns a stored rating whose rank is within
    ``n / accuracy`` of the middle; dirty values count as given.
    """
    events = rating_events(ratings).filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return (events.groupBy("movie_id")
            .agg(F.percentile_approx(F.col("rating").cast("double"), 0.5, accuracy).alias("median_rating")))
