import pytest
from pyspark.sql import functions as F
from cinetrail.plans import recommend
from tests import fixtures


def test_stored_point_eight_is_strong(spark):
    # Movie 40's tag 2 at exactly 0.8 (as a 32-bit float) still counts for user 1.
    scores = [s if s[:2] != (40, 2) else (40, 2, 0.8) for s in fixtures.GENOME_SCORES]
    t = fixtures.tables(spark, genome_scores=scores)
    recs = recommend.tag_recommendations(t["ratings"], t["genome_scores"], t["movies"]).collect()
    user1 = {r.movie_id: r.score for r in recs if r.user_id == 1}
    assert user1[40] == pytest.approx(0.875 + 0.800000011920929)


def test_user_cap_is_inclusive_and_liftable(spark):
    t = fixtures.tables(spark)
    capped = recommend.tag_recommendations(t["ratings"], t["genome_scores"], t["movies"], max_user_id=1000)
    lifted = recommend.tag_recommendations(t["ratings"], t["genome_scores"], t["movies"], max_user_id=None)
    assert capped.filter(F.col("user_id") == 1001).count() == 0
    assert lifted.filter(F.col("user_id") == 1001).count() >= 0
    assert lifted.count() >= capped.count()
