"""Cases in which a small slip in rounding, reading or counting changes a result."""

import os

import pytest
from cinetrail.functions.columns import rating_decimal
from cinetrail.operators import approx, components, ranking, sequence
from cinetrail.schemas import RAW_SCHEMAS


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["ratings"])


def test_ratings_are_rounded_once(spark):
    rows = spark.createDataFrame([(3.2499999,), (9.9499999,), (9.95,), (3.25,), (-3.25,), (float("nan"),)], "r double")
    got = [None if r[0] is None else float(r[0]) for r in rows.select(rating_decimal("r")).collect()]
    assert got == [3.2, 9.9, None, 3.3, -3.3, None]


def test_small_scores_keep_their_order(spark):
    rows = spark.createDataFrame([(2.0e-14,), (1.0e-14,), (0.0,), (0.1 + 0.2,), (0.3,)], "s double")
    a, b, zero, c, d = [r[0] for r in rows.select(ranking.significant("s", 12)).collect()]
    assert a > b > zero == 0 and c == d


def test_components_that_do_not_settle_are_an_error(spark):
    chain = spark.range(64).selectExpr("id as u", "id + 1 as v")
    with pytest.raises(RuntimeError):
        components.connected_components(chain, max_rounds=1)
    assert {r.component for r in components.connected_components(chain).collect()} == {0}


def test_small_movies_count_users_within_five_percent(spark):
    rows = spark.range(20_000 * 19).selectExpr("id as userId", "id div 19 as movieId", "3.0D as rating", "id as timestamp")
    worst = approx.approx_users_per_movie(rows).selectExpr("max(abs(approx_users - 19))").first()[0]
    assert worst / 19 <= 0.05


def test_popular_movie_gets_right_probabilities(spark):
    # Every user goes from movie 1 to a movie of their own, ten of them twice.
    rows = [(u, m, 3.0, t) for u in range(200) for t, m in enumerate([1, 10 + u] * (2 if u < 10 else 1))]
    got = {(r.i, r.j): r.p_ij for r in
           sequence.transition_probabilities(sequence.transition_counts(_ratings(spark, rows))).collect()}
    assert got[1, 10] == pytest.approx(2 / 210) and got[1, 209] == pytest.approx(1 / 210)
    assert sum(p for (i, _), p in got.items() if i == 1) == pytest.approx(1)
