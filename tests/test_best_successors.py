"""Lists read from the tops of long successor lists equal scoring every successor."""

import random

import pytest

from cinetrail.operators import best_successors, sequence
from cinetrail.operators.history import positioned_keys, rating_events
from cinetrail.plans.recommend import transition_model
from cinetrail.schemas import RAW_SCHEMAS
from cinetrail.session import stage_table
from tests import fixtures


def test_users_of_a_popular_movie_read_few_of_its_successors(spark, monkeypatch):
    rng = random.Random(5)
    # Movie 1 leads to nearly all 300 others, some far more often, and ends many histories.
    rows = [(u, m, 4.0, t) for u in range(500) for t in range(0, 8, 2)
            for m, t in ((1, t), (2 + int(300 * rng.random() ** 3), t + 1))]
    rows += [(u, 1, 3.0, 9) for u in range(0, 500, 2)]
    # Two movies with equally likely successors of their own: the first few prove nothing for who rated both.
    rows += [(1000 * m + u, movie, 4.0, t) for m in (1, 2) for u in range(20) for movie, t in ((1000 * m, 1), (1001 * m + u + 50, 2))]
    rows += [(5000, 1000, 4.0, 1), (5000, 2000, 4.0, 2)]
    ratings = spark.createDataFrame(rows, RAW_SCHEMAS["ratings"])
    events = rating_events(ratings)
    seeds = stage_table(sequence.seeds_from_keys(positioned_keys(events), with_rows=True), "seeds")
    model = stage_table(sequence.rank_successors(transition_model(ratings)), "model")
    joined, read = best_successors.balanced_join, []

    def counted(*args):
        out = joined(*args)
        read.append(out.count())
        return out

    monkeypatch.setattr(best_successors, "balanced_join", counted)
    found = {}
    for r in best_successors.best_unseen_successors(seeds, model, events, k=3, block=2, growth=2).collect():
        found.setdefault(r.user_id, []).append((r["rank"], r.candidate_movie_id, pytest.approx(r.score)))
    want = {u: [(rank, j, score) for j, score, rank in rows] for u, rows in fixtures.next_movie_lists(rows, k=3).items()}
    assert {u: sorted(rows, key=lambda r: r[0]) for u, rows in found.items()} == {u: rows for u, rows in want.items() if rows}
    every = seeds.join(model, "i").count()
    assert len(read) > 1 and sum(read) < every / 2
