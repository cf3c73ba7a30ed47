from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetrail.operators import approx
from cinetrail.schemas import RAW_SCHEMAS
from tests import fixtures


def _edges(rows):
    return {k: v for k, v in fixtures.transition_counts(rows).items() if None not in k}


def test_approx_users_and_median_within_bounds(spark, data_root):
    from cinetrail.sources.tables import read_raw
    ratings = read_raw(spark, f"{data_root}/sf0.01", "ratings")
    est = {r.movie_id: r.approx_users for r in approx.approx_users_per_movie(ratings).collect()}
    exact = {r.movieId: r.n for r in ratings.filter(F.col("movieId").isNotNull()).groupBy("movieId")
             .agg(F.countDistinct("userId").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n
    med = {r.movie_id: r.median_rating for r in approx.approx_rating_median_per_movie(ratings).collect()}
    values = defaultdict(list)
    for r in ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull()).collect():
        values[r.movieId].append(r.rating)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        ok = [p for p in range(1, n + 1) if vs[p - 1] == med[m] and abs(p - -(-n // 2)) <= 0.01 * n + 1]
        assert ok, m


def test_late_rows_against_arrival_order(spark, scratch):
    rows = [(1, 1, 4.0, 100), (1, 2, 4.0, 300), (2, 3, 4.0, 200), (2, 4, 4.0, 400), (3, 5, 4.0, 50)]
    path = f"{scratch}/ratings"
    spark.createDataFrame(rows, RAW_SCHEMAS["ratings"]).coalesce(1).write.parquet(path)
    from cinetrail.operators.lateness import late_ratings
    got = [(r.arrival, r.timestamp, r.late_seconds)
           for r in late_ratings(spark.read.parquet(path), block=2).orderBy("arrival").collect()]
    assert got == [(3, 200, 100), (5, 50, 350)]
