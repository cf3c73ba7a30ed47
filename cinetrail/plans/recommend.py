"""The two recommenders as single lazy plans.

Sequential: the next movies a user is likely to rate, from the user's last two
rated movies and the first-order transition model. Tag: unseen movies that
share strong content tags with movies the user liked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetrail.operators import sequence
from cinetrail.operators import tags as tag_ops
from cinetrail.operators.best_successors import best_unseen_successors
from cinetrail.operators.history import positioned_keys, rating_events, weighted_pairs
from cinetrail.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from cinetrail.operators.ranking import (exclude_seen, order_by_user_rank, top_k_per_user, unseen_top_k_by_user,
                                         with_movie_details)
from cinetrail.operators.sequence import rank_successors, seeds_from_keys, sequence_scores, transition_probabilities
from cinetrail.operators.tag_blocks import best_by_shared_tags, shared_tag_rows
from cinetrail.session import stage_table
from cinetrail.sources.snapshot import materialize


def transition_model(ratings: DataFrame, chunk_days: int = 1) -> DataFrame:
    """``i, j, p_ij`` for the ratings' histories."""
    keys = positioned_keys(rating_events(ratings), chunk_days, with_null_user=False)
    counts = weighted_pairs(keys).groupBy("i", "j").agg(F.sum("w").alias("co_cnt"))
    return transition_probabilities(counts)


def all_sequence_scores(ratings: DataFrame, n_seeds: int = 2, chunk_days: int = 1) -> DataFrame:
    """``user_id, candidate_movie_id, score`` of every successor of each user's last movies, seen ones included."""
    # Positions feed both the model and the seeds, so they are stored once.
    keys = stage_table(positioned_keys(rating_events(ratings), chunk_days), "history-keys")
    counts = weighted_pairs(keys).groupBy("i", "j").agg(F.sum("w").alias("co_cnt"))
    return sequence_scores(stage_table(seeds_from_keys(keys, n_seeds), "seeds"),
                           stage_table(transition_probabilities(counts), "transition-model"))


def ranked_sequence_recommendations(ratings: DataFrame, n_seeds: int = 2, k: int = 10,
                                    probabilities: DataFrame | None = None,
                                    chunk_days: int = 1,
                                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                                    prune: bool | None = None, model_path: str | None = None) -> DataFrame:
    """``user_id, candidate_movie_id, score, rank`` before the catalog join.

    Pass a stored transition model as ``probabilities`` to reuse it; otherwise the model
    is built and stored, as the snapshot at ``model_path`` if later runs are to read it.

    With pruning each user reads the successors of each seed only until a bound proves
    that no other movie can enter the list. ``prune=None`` prunes when an estimate shows it cuts the scored
    rows at least ``PRUNE_GAIN``-fold, as it does once catalogs are much
    longer than histories; both paths give the same lists. The full path joins seeds to the model:
    when the model fits the broadcast limit, seeds are partitioned by user and
    the scored rows are summed without a shuffle; a larger model is joined by seed movie
    with a shuffle that deals out the users of popular seeds.
    """
    events = rating_events(ratings)
    keys = positioned_keys(events, chunk_days)
    if probabilities is None:
        # Positions feed both the model and the seeds, so they are stored once.
        keys = stage_table(keys, "history-keys")
        counts = weighted_pairs(keys).groupBy("i", "j").agg(F.sum("w").alias("co_cnt"))
        model = transition_probabilities(counts)
        probabilities = materialize(model, model_path) if model_path else stage_table(model, "transition-model")
    seeds = stage_table(seeds_from_keys(keys, n_seeds, with_rows=True), "seeds")
    return best_lists(seeds, probabilities, events, k, broadcast_rows, prune)


def best_lists(seeds: DataFrame, probabilities: DataFrame, events: DataFrame, k: int = 10,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS, prune: bool | None = None) -> DataFrame:
    """The ranked lists for stored ``seeds`` (``user_id, i, user_rows``) and a stored model; see above for ``prune``."""
    if prune is None:
        prune = _pruning_pays(seeds, probabilities, k)
    if not prune:
        return _full_sequence_top_k(seeds.select("user_id", "i"), probabilities, events, k, broadcast_rows)
    ranked_model = stage_table(rank_successors(probabilities), "ranked-model")
    # The null user has seen nothing and is scored in full.
    unnamed = F.broadcast(seeds.filter(F.col("user_id").isNull()).select("user_id", "i"))
    scores = (unnamed.join(probabilities, "i").groupBy("user_id", F.col("j").alias("candidate_movie_id"))
              .agg(F.sum("p_ij").alias("score")))
    return best_unseen_successors(seeds, ranked_model, events, k).unionByName(top_k_per_user(scores, k))


# Pruning adds several shuffles of the candidate rows; it is chosen when it
# cuts the scored rows by at least this factor.
PRUNE_GAIN = 16


def _pruning_pays(seeds: DataFrame, probabilities: DataFrame, k: int) -> bool:
    """Compare scored rows of the full path with an upper bound for pruning.

    Full scoring reads every successor of every seed; pruning reads at most
    ``k + history length`` of them per seed. Both sums come from one small
    aggregate over the seeds and the per-movie successor counts.
    """
    successors = probabilities.groupBy("i").agg(F.count(F.lit(1)).alias("n_succ"))
    est = (seeds.join(successors, "i")
           .agg(F.sum("n_succ").alias("full"),
                F.sum(F.least(F.col("n_succ"), F.lit(k) + F.col("user_rows"))).alias("pruned"))
           .first())
    if est is None or est["full"] is None:
        return False
    return est["pruned"] * PRUNE_GAIN <= est["full"]


def _full_sequence_top_k(seeds: DataFrame, probabilities: DataFrame, events: DataFrame, k: int,
                         broadcast_rows: int) -> DataFrame:
    """Score every successor of every seed, drop seen movies, keep the top k."""
    if fits_broadcast(probabilities, broadcast_rows):
        parts = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fan = (seeds.repartition(parts, "user_id").join(F.broadcast(probabilities), "i")
               .select("user_id", F.col("j").alias("candidate_movie_id"), F.col("p_ij").alias("p")))
        return unseen_top_k_by_user(fan, events, k, parts)
    scores = sequence_scores(seeds, probabilities)
    return top_k_per_user(exclude_seen(scores, events), k)


def next_movie_recommendations(ratings: DataFrame, movies: DataFrame, n_seeds: int = 2, k: int = 10,
                               probabilities: DataFrame | None = None, chunk_days: int = 1,
                               ordered: bool = True, model_path: str | None = None) -> DataFrame:
    """Each user's top-k unseen next movies with titles, by user then rank.

    ``probabilities`` and ``model_path`` are those of ``ranked_sequence_recommendations``.

    ``ordered=False`` skips the final global sort for callers that aggregate.
    """
    ranked = ranked_sequence_recommendations(ratings, n_seeds, k, probabilities, chunk_days, model_path=model_path)
    titled = with_movie_details(ranked, movies)
    return order_by_user_rank(titled) if ordered else titled


# Rows that a join of profiles and movies by tag may produce; beyond, their product is taken in blocks.
TAG_JOIN_ROWS = 20_000_000


def ranked_tag_recommendations(ratings: DataFrame, genome_scores: DataFrame, k: int = 10,
                               min_rating: float = 4.0, max_user_id: int | None = 1000,
                               min_relevance: float = 0.8,
                               broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                               slice_movies: int = 1024, join_rows: int = TAG_JOIN_ROWS) -> DataFrame:
    """``user_id, candidate_movie_id, score, rank`` before the catalog join.

    Movies are scored in slices, those with the highest possible score first: no user
    can give a movie more than its strong relevances add up to. A user whose list
    already beats the next slice needs no more of them. That ends the work early for
    users with many liked tags, who share tags with nearly every movie; a user
    with few tags has few movies to score. ``slice_movies`` is the size of the first
    slice; ``join_rows`` is the number of rows up to which profiles meet the movies in a join
    by tag, instead of as matrices. Neither changes the result.
    """
    events = rating_events(ratings)
    likes = tag_ops.liked_movies(events, min_rating, max_user_id)
    strong = tag_ops.strong_tags(genome_scores, min_relevance).withColumn("relevance", F.col("relevance").cast("double"))
    profile = stage_table(tag_ops.user_tag_profile(likes, strong), "tag-profiles")
    totals = stage_table(strong.groupBy("movie_id").agg(F.sum("relevance").alias("total")), "tag-totals")
    if totals.count() <= slice_movies:
        return _tag_slice_top_k(profile, strong, events, k, broadcast_rows, join_rows)
    spark = ratings.sparkSession
    waiting = profile
    held = done = spark.createDataFrame([], "user_id long, candidate_movie_id long, score double")
    highest = float("inf")
    while True:
        left = totals.filter(F.col("total") < highest)
        lowest = left.orderBy(F.desc("total")).limit(slice_movies).agg(F.min("total")).first()[0]
        rows = strong.join(left.filter(F.col("total") >= lowest).select("movie_id"), "movie_id", "left_semi")
        seen = events.join(waiting.select("user_id").distinct(), "user_id", "left_semi")
        found = _tag_slice_top_k(waiting, rows, seen, k, broadcast_rows, join_rows).drop("rank")
        best = stage_table(top_k_per_user(held.unionByName(found), k), "tag-lists")
        following = left.filter(F.col("total") < lowest).agg(F.max("total")).first()[0]
        if following is None:
            return top_k_per_user(done.unionByName(best.drop("rank")), k)
        # Sums of the same values in another order may differ in their last digits.
        settled = best.filter((F.col("rank") == k) & (F.col("score") > following * (1 + 1e-9))).select("user_id")
        done = done.unionByName(best.join(settled, "user_id", "left_semi").drop("rank"))
        held = best.join(settled, "user_id", "left_anti").drop("rank")
        waiting = stage_table(waiting.join(settled, "user_id", "left_anti"), "tag-profiles")
        highest, slice_movies = lowest, slice_movies * 4


def _tag_slice_top_k(profile: DataFrame, strong: DataFrame, events: DataFrame, k: int, broadcast_rows: int,
                     join_rows: int) -> DataFrame:
    """Each profile's k best unseen movies among those with the given strong rows.

    Strong rows within the broadcast limit are sent to every task; otherwise each tag is
    spread over salted tasks and the sums are shuffled by user and movie.
    """
    if fits_broadcast(strong, broadcast_rows):
        if shared_tag_rows(profile, strong) > join_rows:
            best = best_by_shared_tags(profile, strong, events, k)
            if best is not None:
                return best
        # Profiles partitioned by user meet the broadcast strong rows where they
        # lie, so the fan-out is summed without a shuffle.
        parts = int(profile.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fan = (profile.repartition(parts, "user_id")
               .join(F.broadcast(strong.select("tag_id", "movie_id", "relevance")), "tag_id")
               .select("user_id", F.col("movie_id").alias("candidate_movie_id"), F.col("relevance").alias("p")))
        return unseen_top_k_by_user(fan, events, k, parts)
    scores = tag_ops.tag_scores(profile, strong, broadcast_rows=0)
    return top_k_per_user(exclude_seen(scores, events), k)


def tag_recommendations(ratings: DataFrame, genome_scores: DataFrame, movies: DataFrame, k: int = 10,
                        min_rating: float = 4.0, max_user_id: int | None = 1000,
                        min_relevance: float = 0.8, ordered: bool = True) -> DataFrame:
    """Top-k unseen movies sharing strong tags with liked movies, by user then rank.

    ``max_user_id=None`` lifts the user-id cap.
    """
    ranked = ranked_tag_recommendations(ratings, genome_scores, k, min_rating, max_user_id, min_relevance)
    titled = with_movie_details(ranked, movies)
    return order_by_user_rank(titled) if ordered else titled


# DuckDB statements over the raw tables (registered as views by name) stating
# what the recommenders return; the tests compare the jobs with them.
CATALOG_CTE = """
cat AS (
  SELECT movie_id, title,
         CASE WHEN regexp_matches(regexp_replace(trim(release_year), '\\.0$', ''), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(trim(release_year), '\\.0$', '') AS INTEGER) END AS release_year
  FROM (SELECT movie_id, title, release_year,
               row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS FIRST,
                                  release_year NULLS FIRST) AS pick
        FROM movies)
  WHERE pick = 1)
"""

RANKED_CTE = """
unseen AS (
  SELECT * FROM scored sc
  WHERE NOT EXISTS (SELECT 1 FROM ratings r
                    WHERE r.userId = sc.user_id AND r.movieId = sc.candidate_movie_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY score DESC, candidate_movie_id NULLS LAST) AS rank
  FROM unseen WHERE true QUALIFY rank <= 10)
"""

RANK_TAIL = RANKED_CTE + "," + CATALOG_CTE + """
SELECT r.user_id, r.candidate_movie_id AS movie_id, c.title AS movie_title, c.release_year,
       r.score, r.rank::BIGINT AS rank
FROM ranked r JOIN cat c ON c.movie_id = r.candidate_movie_id
"""

SEQUENCE_SCORED_CTE = """,
scored AS (
  SELECT s.user_id, p.j AS candidate_movie_id, sum(p.p_ij) AS score
  FROM seeds s JOIN probs p ON p.i = s.i GROUP BY s.user_id, p.j),
"""

NEXT_MOVIE_RECOMMENDATIONS_SQL = "WITH " + sequence.HISTORY_CTE + SEQUENCE_SCORED_CTE + RANK_TAIL

# The ranked sequential rows before the catalog join (the exported list).
SEQUENTIAL_EXPORT_SQL = ("WITH " + sequence.HISTORY_CTE + SEQUENCE_SCORED_CTE + RANKED_CTE + """
SELECT user_id, candidate_movie_id, score, rank::BIGINT AS rank FROM ranked
""")

TAG_RECOMMENDATIONS_SQL = ("WITH " + tag_ops.tag_cte(1000) + """,
scored AS (SELECT * FROM tscores),
""" + RANK_TAIL)

TAG_RECOMMENDATIONS_ALL_USERS_SQL = ("WITH " + tag_ops.tag_cte(None) + """,
scored AS (SELECT * FROM tscores),
""" + RANK_TAIL)
