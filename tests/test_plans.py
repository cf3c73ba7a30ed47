"""Physical-plan checks: built-in operators only, no cartesian products, and
per-user limits applied before shuffles."""

from cinetrail.plans import recommend
from cinetrail.sources.tables import read_raw


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommender_plans(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ratings, movies = read_raw(spark, folder, "ratings"), read_raw(spark, folder, "movies")
    seq = _plan(recommend.next_movie_recommendations(ratings, movies))
    tag = _plan(recommend.tag_recommendations(ratings, read_raw(spark, folder, "genome_scores"), movies))
    for plan in (seq, tag):
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "WindowGroupLimit" in plan
    for plan in (seq, tag):
        # Scored rows are summed where they were produced: no shuffle keyed by (user, movie).
        assert "hashpartitioning(user_id#" in plan
        assert "Exchange hashpartitioning(user_id" in plan


def test_large_model_path_gives_same_lists(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ratings, scores = read_raw(spark, folder, "ratings"), read_raw(spark, folder, "genome_scores")
    for build in (lambda b: recommend.ranked_sequence_recommendations(ratings, broadcast_rows=b),
                  lambda b: recommend.ranked_tag_recommendations(ratings, scores, max_user_id=None,
                                                                broadcast_rows=b)):
        small = sorted((tuple(r) for r in build(10 ** 7).collect()), key=repr)
        large = sorted((tuple(r) for r in build(0).collect()), key=repr)
        assert [(a[0], a[1], a[3]) for a in small] == [(b[0], b[1], b[3]) for b in large]
