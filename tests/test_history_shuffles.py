"""Histories are read and shuffled once, however many parts of the plan need them."""

import pytest

from cinetrail.operators import sequence
from cinetrail.plans.recommend import transition_model
from tests import fixtures


@pytest.mark.parametrize("job", [sequence.transition_counts, sequence.consecutive_pairs, transition_model,
                                 ])
def test_ratings_are_read_once(spark, scratch, job):
    fixtures.tables(spark)["ratings"].write.parquet(f"{scratch}/ratings.parquet")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(spark.read.parquet(f"{scratch}/ratings.parquet"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("FileScan") == 1


def test_short_histories_are_shuffled_once_and_never_joined(spark):
    from cinetrail.operators.history import positioned_keys, rating_events
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keys = positioned_keys(rating_events(fixtures.tables(spark)["ratings"]))
        plan = keys._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert plan.count("Exchange ") == 1 and "Join" not in plan


@pytest.mark.parametrize("chunk_days", [1, 30])
def test_long_histories_are_positioned_alike_in_chunks(spark, chunk_days):
    from cinetrail.operators.history import positioned_keys, rating_events
    from tests.test_sequence import _random_rows, _ratings
    events = rating_events(_ratings(spark, _random_rows(5)))

    def rows(**how):
        return sorted((tuple(r) for r in positioned_keys(events, chunk_days, **how).collect()), key=repr)
    assert rows(window_rows=0) == rows(window_rows=40) == rows()
