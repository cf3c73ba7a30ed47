"""A movie that ends most histories is scored in many tasks, with the same lists."""

import random

import pytest
from pyspark.sql import functions as F

from cinetrail import jobs
from cinetrail.operators import joins
from cinetrail.operators.sequence import recent_seeds, sequence_scores
from cinetrail.plans.recommend import transition_model
from cinetrail.schemas import RAW_SCHEMAS
from cinetrail.session import stage_table
from tests import fixtures


def dominated(rng, users=400):
    """Most users rated movie 1 last."""
    rows = [(u, rng.randrange(2, 80), 4.0, t) for u in range(users) for t in range(5)]
    return rows + [(u, 1, 3.0, 9) for u in range(users) if u % 8] + [(u, rng.randrange(2, 80), 3.0, 10) for u in range(0, users, 5)]


def test_scores_do_not_depend_on_the_shares(spark):
    ratings = spark.createDataFrame(dominated(random.Random(1)), RAW_SCHEMAS["ratings"])
    seeds, model = stage_table(recent_seeds(ratings), "seeds"), stage_table(transition_model(ratings), "model")
    whole, shared = ({(r.user_id, r.candidate_movie_id): pytest.approx(r.score) for r in
                      sequence_scores(seeds, model, task_rows).collect()} for task_rows in (10 ** 9, 100))
    assert len(whole) > 20_000 and shared == {key: score.expected for key, score in whole.items()}


def test_scored_rows_are_summed_where_they_arise(spark):
    ratings = spark.createDataFrame(dominated(random.Random(2)), RAW_SCHEMAS["ratings"])
    seeds, model = stage_table(recent_seeds(ratings), "seeds"), stage_table(transition_model(ratings), "model")
    sent, dealt = (sequence_scores(seeds, model, task_rows=1000, **how) for how in ({}, {"broadcast_rows": 0}))
    expected = {(r.user_id, r.candidate_movie_id): pytest.approx(r.score) for r in dealt.collect()}
    assert {(r.user_id, r.candidate_movie_id): r.score for r in sent.collect()} == expected
    assert "hashpartitioning(user_id" not in sent._jdf.queryExecution().executedPlan().toString()


def test_no_task_joins_all_users_of_a_popular_seed(spark):
    seeds = spark.range(4000).select(F.col("id").alias("user_id"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("i"))
    model = spark.range(100).select(F.lit(1).cast("long").alias("i"), F.col("id").alias("j"), F.lit(0.01).alias("p_ij"))
    given = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in given}
    try:
        for name, value in given.items():
            spark.conf.set(name, value)
        joined = joins.balanced_join(seeds, model, "i", ["user_id"], task_rows=20_000)
        shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(shares) == 3600 * 100 and max(shares) < 0.5 * sum(shares)


def test_a_later_job_reads_the_stored_model(spark, scratch):
    for name in ("ratings", "movies"):
        fixtures.tables(spark)[name].write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.next_movie_recommendations(spark, scratch, rebuild_model=False)
    first = jobs.next_movie_recommendations(spark, scratch).collect()
    assert first == jobs.next_movie_recommendations(spark, scratch, rebuild_model=False).collect()
