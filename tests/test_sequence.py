import random

import pytest
from pyspark.sql import functions as F

from cinetrail.operators import sequence
from cinetrail.operators.history import positioned_keys, rating_events
from cinetrail.plans import recommend
from cinetrail.schemas import RAW_SCHEMAS
from tests import fixtures


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["ratings"])


def test_transition_probabilities_hand_values(spark):
    probs = recommend.transition_model(fixtures.tables(spark)["ratings"])
    got = {(r.i, r.j): r.p_ij for r in probs.collect()}
    assert got == pytest.approx({(10, 20): 2 / 3, (10, 30): 1 / 3, (20, 10): 1 / 3, (20, 30): 1 / 3,
                                 (20, 40): 1 / 3, (30, 50): 1.0})


def test_next_movie_recommendations_hand_lists(spark):
    t = fixtures.tables(spark)
    recs = recommend.next_movie_recommendations(t["ratings"], t["movies"]).collect()
    got = {}
    for r in recs:
        got.setdefault(r.user_id, []).append((r.movie_id, round(r.score, 9), r.rank))
    assert got == {1: [(50, 1.0, 1), (40, round(1 / 3, 9), 2)], 2: [(30, round(1 / 3, 9), 1)],
                   4: [(30, round(2 / 3, 9), 1), (40, round(1 / 3, 9), 2)],
                   1001: [(20, round(2 / 3, 9), 1), (30, round(1 / 3, 9), 2)]}
    # Rows come ordered by user, then rank.
    assert [(r.user_id, r.rank) for r in recs] == sorted((r.user_id, r.rank) for r in recs)
    titles = {r.movie_id: (r.movie_title, r.release_year) for r in recs}
    assert titles[50] == ("Alpha", 2015) and titles[30] == ("Gamma", None)


def test_self_pair_and_doubled_seed(spark):
    ratings = _ratings(spark, [(1, 10, 4.0, 1), (1, 20, 4.0, 2), (2, 10, 4.0, 1), (2, 10, 3.0, 2)])
    counts = {(r.i, r.j): r.co_cnt for r in sequence.transition_counts(ratings).collect()}
    assert counts == {(10, 20): 1, (10, 10): 1}
    # User 3 has seen only movie 30, twice: both seeds are 10 in user 4's case below.
    ratings = _ratings(spark, [(1, 10, 4.0, 1), (1, 20, 4.0, 2), (2, 10, 4.0, 1), (2, 10, 3.0, 2),
                               (3, 10, 4.0, 1), (3, 10, 4.0, 1)])
    recs = recommend.ranked_sequence_recommendations(ratings).collect()
    user3 = [(r.candidate_movie_id, r.score) for r in recs if r.user_id == 3]
    # Movie 10 is followed by 20 once and by 10 twice (users 2 and 3): 20 scores 2 * 1/3.
    assert user3 == [(20, pytest.approx(2 / 3))]


def test_null_ids_follow_sql_semantics(spark):
    rows = [(1, 10, 4.0, 1), (1, None, 4.0, 2), (2, 10, 4.0, 1), (2, None, 4.0, 2), (3, 10, 4.0, 1),
            (3, 20, 4.0, 2), (4, 10, 4.0, 1), (None, 20, 4.0, 1), (None, 10, 4.0, 2)]
    ratings = _ratings(spark, rows)
    ranked = recommend.ranked_sequence_recommendations(ratings).collect()
    user4 = [(r.candidate_movie_id, round(r.score, 9), r.rank) for r in ranked if r.user_id == 4]
    assert user4 == [(None, round(2 / 3, 9), 1), (20, round(1 / 3, 9), 2)]
    null_user = [(r.candidate_movie_id, r.rank) for r in ranked if r.user_id is None]
    assert null_user == [(None, 1), (20, 2)]
    movies = spark.createDataFrame([(10, "A", "2000"), (20, "B", "2001")], RAW_SCHEMAS["movies"])
    titled = recommend.next_movie_recommendations(ratings, movies).collect()
    assert [(r.movie_id, r.rank) for r in titled if r.user_id == 4] == [(20, 2)]
    pairs = sequence.consecutive_pairs(ratings).collect()
    assert all(p.user_id is not None for p in pairs)
    assert len(pairs) == 3


def _random_rows(seed, n_users=12, n_movies=9, n_rows=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        u = rng.choice(list(range(1, n_users + 1)) + [None])
        m = rng.choice(list(range(1, n_movies + 1)) + [None])
        r = rng.choice([1.0, 2.5, 4.0, 5.0, None])
        t = rng.choice([0, 86_399, 86_400, 172_800, 10 ** 6, 10 ** 6 + 1, 3 * 10 ** 7])
        rows.append((u, m, r, t))
    # Exact repeats and a bulk of one user's rows at one instant.
    rows += rows[:40] + [(1, m, 4.0, 500) for m in range(1, n_movies + 1)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_model(spark, seed):
    rows = _random_rows(seed)
    ratings = _ratings(spark, rows)
    counts = {(r.i, r.j): r.co_cnt for r in sequence.transition_counts(ratings).collect()}
    assert counts == fixtures.transition_counts(rows)
    want = fixtures.next_movie_lists(rows)
    got = {}
    for r in recommend.ranked_sequence_recommendations(ratings).collect():
        got.setdefault(r.user_id, []).append((r.candidate_movie_id, r.score, r.rank))
    for u in set(want) | set(got):
        w = want.get(u, [])
        g = sorted(got.get(u, []), key=lambda x: x[2])
        assert [(m, rk) for m, _, rk in g] == [(m, rk) for m, _, rk in w], u
        assert [s for _, s, _ in g] == pytest.approx([s for _, s, _ in w])


def test_positions_ignore_chunk_size_and_partitioning(spark):
    rows = _random_rows(3)
    ratings = _ratings(spark, rows)
    base = sorted((tuple(r) for r in sequence.interaction_sequence(ratings).collect()), key=repr)
    shuffled = ratings.repartition(5, F.rand(7))
    for chunk_days in (1, 30):
        other = sorted((tuple(r) for r in sequence.interaction_sequence(shuffled, chunk_days).collect()), key=repr)
        assert other == base
    hist = fixtures.histories(rows)
    for u, hrows in hist.items():
        got = sorted((r.rn, r.movie_id) for r in sequence.interaction_sequence(ratings).collect()
                     if r.user_id == u)
        assert [m for _, m in got] == [r[1] for r in hrows]
        break


def test_pairs_are_ratings_minus_users(spark):
    rows = [r for r in _random_rows(4) if r[0] is not None]
    ratings = _ratings(spark, rows)
    n_pairs = sequence.consecutive_pairs(ratings).count()
    assert n_pairs == len(rows) - len({r[0] for r in rows})
    pairs = sequence.consecutive_pairs(ratings)
    assert pairs.filter(F.col("rn_j") != F.col("rn_i") + 1).count() == 0


def test_large_copy_groups_expand_in_blocks(spark):
    from cinetrail.operators.history import expand_positions
    keys = positioned_keys(rating_events(_ratings(spark, [(1, 10, 4.0, 5)] * 7 + [(1, 11, 4.0, 6)])))
    rows = expand_positions(keys, "rn_first", "mult", "rn", ["_user_key", "ts", "movie_id"], block=3)
    assert sorted(r.rn for r in rows.collect()) == list(range(1, 9))


def test_seeds_and_scores(spark):
    ratings = fixtures.tables(spark)["ratings"]
    seeds = {(r.user_id, r.rpos): r.i for r in sequence.recent_seeds(ratings).collect()}
    assert seeds[(1, 1)] == 30 and seeds[(1, 2)] == 20 and seeds[(1001, 1)] == 10
    assert (1001, 2) not in seeds
    probs = recommend.transition_model(ratings)
    scores = sequence.sequence_scores(sequence.recent_seeds(ratings), probs)
    assert scores.filter((F.col("score") <= 0) | (F.col("score") > 2)).count() == 0


def test_pruned_lists_equal_full_scoring(spark):
    import random as rnd
    rng = rnd.Random(21)
    rows = [(rng.randint(1, 60), rng.choice(range(1, 41)), 4.0, rng.randint(0, 10 ** 6)) for _ in range(1500)]
    rows += [(None, 3, 4.0, 5), (None, 4, 4.0, 6)]
    # Movie 99 has eight equally likely successors, so a user whose only seed
    # is 99 has a bound equal to the k-th score and takes the full path.
    rows += [(200 + n, 99, 4.0, 1) for n in range(8)] + [(200 + n, 50 + n, 4.0, 2) for n in range(8)]
    rows += [(300, 99, 4.0, 1)]
    ratings = _ratings(spark, rows)
    k = 3
    pruned = sorted((tuple(r) for r in recommend.ranked_sequence_recommendations(ratings, k=k, prune=True)
                     .collect()), key=repr)
    full = sorted((tuple(r) for r in recommend.ranked_sequence_recommendations(ratings, k=k, prune=False)
                   .collect()), key=repr)
    assert [(a[0], a[1], a[3]) for a in pruned] == [(b[0], b[1], b[3]) for b in full]
    assert [a[2] for a in pruned] == pytest.approx([b[2] for b in full])
    want = fixtures.next_movie_lists(rows, k=k)
    assert sum(len(v) for v in want.values()) == len(full)
    # Both outcomes of the bound occur on this data.
    from cinetrail.operators.history import positioned_keys, rating_events
    events = rating_events(ratings)
    keys = positioned_keys(events)
    model = sequence.rank_successors(recommend.transition_model(ratings))
    flags = {r.exact for r in sequence.pruned_sequence_top_k(sequence.seeds_from_keys(keys), model, events, k)
             .select("exact").distinct().collect()}
    assert flags == {True, False}
