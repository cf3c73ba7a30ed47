"""Tag lists found in slices equal full scoring and need far fewer scored rows."""

import random

from cinetrail.plans import recommend
from cinetrail.schemas import RAW_SCHEMAS


def test_slices_give_the_same_lists_from_fewer_rows(spark, monkeypatch):
    rng = random.Random(12)
    # Many movies have few strong tags and a few have many, so that few can lead a list.
    scores = [(m, t, round(rng.uniform(0.81, 1), 5)) for m in range(1500)
              for t in rng.sample(range(80), min(80, int(4 * rng.paretovariate(1.3))))]
    ratings = [(u, rng.randrange(1500), 5.0, t) for u in range(25) for t in range(rng.choice([1, 12, 40]))]
    tables = (spark.createDataFrame(ratings, RAW_SCHEMAS["ratings"]),
              spark.createDataFrame(scores, RAW_SCHEMAS["genome_scores"]))
    score_slice, scored = recommend.unseen_top_k_by_user, []

    def counted(fan, *args, **kwargs):
        scored.append(fan.count())
        return score_slice(fan, *args, **kwargs)

    monkeypatch.setattr(recommend, "unseen_top_k_by_user", counted)

    def lists(**slices):
        scored.clear()
        rows = recommend.ranked_tag_recommendations(*tables, **slices).collect()
        return {(r.user_id, r["rank"]): (r.candidate_movie_id, round(r.score, 9)) for r in rows}, sum(scored)

    whole, all_rows = lists(slice_movies=10_000)
    sliced, few_rows = lists(slice_movies=40)
    assert sliced == whole and len(whole) == 250
    assert few_rows < all_rows / 2, (few_rows, all_rows)
    assert lists(slice_movies=40, broadcast_rows=0)[0] == whole


def test_blocks_give_the_same_lists_as_joins(spark):
    rng = random.Random(13)
    # Movies in pairs with the same tags tie; a tag that comes twice for a movie counts twice.
    scores = [(m + twin, t, round(rng.uniform(0.81, 1), 5)) for m in range(0, 120, 2) for twin in (0, 0)
              for t in rng.sample(range(30), rng.choice([1, 2, 9]))]
    scores += [(m + 1, t, r) for m, t, r in scores]
    ratings = [(u, rng.randrange(130), rng.choice([3.0, 5.0]), t) for u in range(1, 30) for t in range(rng.choice([1, 40]))]
    tables = (spark.createDataFrame(ratings, RAW_SCHEMAS["ratings"]),
              spark.createDataFrame(scores, RAW_SCHEMAS["genome_scores"]))

    def lists(**how):
        return sorted(map(tuple, recommend.ranked_tag_recommendations(*tables, **how).select(
            "user_id", "rank", "candidate_movie_id", "score").collect()))

    joined = lists()
    assert len(joined) > 100
    assert lists(join_rows=0) == joined == lists(join_rows=0, slice_movies=25)
