"""First-order next-movie model over rating histories.

P(j | i) is the number of times movie j directly follows movie i in some
user's history, divided by the number of transitions leaving i. A user's
score for j sums P(j | seed) over the user's last two rated movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.operators.history import (USER_KEYS, _UK, as_utc_timestamp, expand_positions,
                                         positioned_keys, rating_events, user_from_keys, weighted_pairs)
from cinetrail.operators.joins import (DEFAULT_BROADCAST_ROWS, DEFAULT_TASK_ROWS, balanced_join, fits_broadcast,
                                       joined_rows)
from cinetrail.operators.ranking import significant, top_k_per_user


def interaction_sequence(ratings: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Number each user's ratings in history order.

    Returns ``user_id, movie_id, rated_at, rating, rn``: one row per rating
    row; identical rows take consecutive numbers.
    """
    events = rating_events(ratings)
    keys = positioned_keys(events, chunk_days)
    rows = expand_positions(keys, "rn_first", "mult", "rn", USER_KEYS + ["ts", "movie_id", "rating"])
    return rows.select(user_from_keys(), "movie_id", as_utc_timestamp(events).alias("rated_at"),
                       "rating", F.col("rn").cast("long").alias("rn"))


def consecutive_pairs(ratings: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Pair each rating with the same user's next rating.

    Returns ``user_id, i, j, i_time, j_time, rn_i, rn_j``. The null user makes
    no pairs; a history of n rows gives n - 1 pairs; self-pairs stay.
    """
    events = rating_events(ratings)
    keys = positioned_keys(events, chunk_days, with_null_user=False)
    # The last copy pairs with the next row; a last copy without one pairs with nothing.
    keys = keys.withColumn("n_pairs", F.col("mult") - F.when(F.col("has_next"), 0).otherwise(1))
    rows = expand_positions(keys.filter(F.col("n_pairs") > 0), "rn_first", "n_pairs", "rn_i",
                            USER_KEYS + ["ts", "movie_id", "rating"])
    last_copy = F.col("rn_i") == F.col("rn_first") + F.col("mult") - 1
    return (rows
            .withColumn("j_ts", F.when(last_copy, F.col("next_ts")).otherwise(F.col("ts")))
            .select(F.col(_UK).alias("user_id"), F.col("movie_id").alias("i"),
                    F.when(last_copy, F.col("next_movie")).otherwise(F.col("movie_id")).alias("j"),
                    as_utc_timestamp(events, "ts").alias("i_time"),
                    as_utc_timestamp(events, "j_ts").alias("j_time"),
                    F.col("rn_i").cast("long").alias("rn_i"), (F.col("rn_i") + 1).cast("long").alias("rn_j")))


def transition_counts(ratings: DataFrame, chunk_days: int = 1) -> DataFrame:
    """``i, j, co_cnt``: how often j directly follows i (occurrences, not users).

    Null movie ids are kept as values. Counts are summed map-side before the
    shuffle on ``(i, j)``, so a popular pair does not overload one task.
    """
    keys = positioned_keys(rating_events(ratings), chunk_days, with_null_user=False)
    return weighted_pairs(keys).groupBy("i", "j").agg(F.sum("w").alias("co_cnt"))


def session_transition_counts(ratings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``i, j, co_cnt`` of transitions within a session.

    Two consecutive ratings belong to one session if at most ``gap_seconds``
    lie between them; a session may last longer and pass midnight.
    """
    pause = F.timestamp_diff("SECOND", F.col("i_time"), F.col("j_time"))
    return (consecutive_pairs(ratings).filter(pause <= gap_seconds)
            .groupBy("i", "j").agg(F.count(F.lit(1)).alias("co_cnt")))


def out_degree(counts: DataFrame) -> DataFrame:
    """``movie_id, out_cnt``: transitions leaving each movie (null is one value)."""
    return counts.groupBy(F.col("i").alias("movie_id")).agg(F.sum("co_cnt").cast("long").alias("out_cnt"))


def transition_probabilities(counts: DataFrame) -> DataFrame:
    """``i, j, p_ij``: counts normalized per non-null ``i``; no smoothing.

    The totals are summed map-side and joined back, so the successors of a very
    popular movie never meet in one task.
    """
    known = counts.filter(F.col("i").isNotNull())
    totals = known.groupBy("i").agg(F.sum("co_cnt").alias("out_cnt"))
    return known.join(totals, "i").select(
        "i", "j", (F.col("co_cnt").cast("double") / F.col("out_cnt").cast("double")).alias("p_ij"))


def recent_seeds(ratings: DataFrame, n_seeds: int = 2, chunk_days: int = 1) -> DataFrame:
    """``user_id, i, rpos``: each history's last ``n_seeds`` rows (rpos 1 = last)."""
    keys = positioned_keys(rating_events(ratings), chunk_days)
    return seeds_from_keys(keys, n_seeds)


def seeds_from_keys(keys: DataFrame, n_seeds: int = 2, with_rows: bool = False) -> DataFrame:
    """``user_id, i, rpos`` (and the history length ``user_rows`` if asked)."""
    first_wanted = F.col("user_rows") - n_seeds + 1
    last = F.col("rn_first") + F.col("mult") - 1
    tail = keys.filter(last >= first_wanted)
    positions = F.explode(F.sequence(F.greatest(F.col("rn_first"), first_wanted), last)).alias("pos")
    extra = ["user_rows"] if with_rows else []
    return (tail.select(user_from_keys(), F.col("movie_id").alias("i"), "user_rows", positions)
            .select("user_id", "i", (F.col("user_rows") - F.col("pos") + 1).cast("long").alias("rpos"), *extra))


# Rows that a task sums up at most when the seeds are sent to every task.
SCORED_ROWS = 500_000


def sequence_scores(seeds: DataFrame, probabilities: DataFrame, task_rows: int = DEFAULT_TASK_ROWS,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``user_id, candidate_movie_id, score``: P(j | seed) summed over seeds.

    A repeated seed counts twice. Every seed meets all its successors, which makes far more
    rows than either table has. Seeds within the broadcast limit are sent to every task and the
    model is partitioned by successor: all rows of a user and a movie then arise in one task and are
    summed there, without a shuffle. With more seeds, the users of a popular seed movie are dealt
    over several tasks, each with a copy of the successors, and the sums are shuffled.
    Both inputs should be stored tables.
    """
    seeds = seeds.select("user_id", "i")
    if fits_broadcast(seeds, broadcast_rows):
        parts = max(int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                    -(-joined_rows(seeds, probabilities, "i") // min(task_rows, SCORED_ROWS)))
        scored = probabilities.repartition(parts, "j").join(F.broadcast(seeds), "i")
    else:
        scored = balanced_join(seeds, probabilities, "i", ["user_id"], task_rows)
    return (scored.groupBy("user_id", F.col("j").alias("candidate_movie_id"))
            .agg(F.sum("p_ij").alias("score")))


# DuckDB statements over the raw tables stating what the sequential pieces
# return; the tests compare the jobs with them.
HISTORY_CTE = """
hist AS (
  SELECT userId AS user_id, movieId AS movie_id, rating, "timestamp" AS ts,
         row_number() OVER (PARTITION BY userId
                            ORDER BY "timestamp", movieId NULLS LAST, rating NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY userId) AS n
  FROM ratings),
pairs AS (
  SELECT user_id, movie_id AS i, lead(movie_id) OVER next AS j, ts AS i_ts, lead(ts) OVER next AS j_ts,
         rn AS rn_i, rn + 1 AS rn_j
  FROM hist WHERE user_id IS NOT NULL WINDOW next AS (PARTITION BY user_id ORDER BY rn) QUALIFY rn < n),
counts AS (SELECT i, j, count(*) AS co_cnt FROM pairs GROUP BY i, j),
probs AS (
  SELECT i, j, co_cnt::DOUBLE / sum(co_cnt) OVER (PARTITION BY i) AS p_ij
  FROM counts WHERE i IS NOT NULL),
seeds AS (SELECT user_id, movie_id AS i, n - rn + 1 AS rpos FROM hist WHERE rn > n - 2)
"""

INTERACTION_SEQUENCE_SQL = "WITH " + HISTORY_CTE + """
SELECT user_id, movie_id, make_timestamp(ts * 1000000) AS rated_at, rating, rn::BIGINT AS rn FROM hist
"""

CONSECUTIVE_PAIRS_SQL = "WITH " + HISTORY_CTE + """
SELECT user_id, i, j, make_timestamp(i_ts * 1000000) AS i_time, make_timestamp(j_ts * 1000000) AS j_time,
       rn_i::BIGINT AS rn_i, rn_j::BIGINT AS rn_j
FROM pairs
"""

TRANSITION_COUNTS_SQL = "WITH " + HISTORY_CTE + "SELECT i, j, co_cnt::BIGINT AS co_cnt FROM counts"

OUT_DEGREE_SQL = "WITH " + HISTORY_CTE + """
SELECT i AS movie_id, sum(co_cnt)::BIGINT AS out_cnt FROM counts GROUP BY i
"""

TRANSITION_PROBABILITIES_SQL = "WITH " + HISTORY_CTE + "SELECT i, j, p_ij FROM probs"

RECENT_SEEDS_SQL = "WITH " + HISTORY_CTE + "SELECT user_id, i, rpos::BIGINT AS rpos FROM seeds"

SEQUENCE_SCORES_SQL = "WITH " + HISTORY_CTE + """
SELECT s.user_id, p.j AS candidate_movie_id, sum(p.p_ij) AS score
FROM seeds s JOIN probs p ON p.i = s.i GROUP BY s.user_id, p.j
"""


def rank_successors(probabilities: DataFrame) -> DataFrame:
    """The model with each row's position in its movie's successor list.

    Adds ``pos`` (1 = most probable; ties by successor id) and ``n_succ``.
    A movie's window holds at most one row per successor movie.
    """
    per_i = Window.partitionBy("i")
    order = per_i.orderBy(F.col("p_ij").desc(), F.col("j").asc_nulls_last())
    return (probabilities.withColumn("pos", F.row_number().over(order).cast("long"))
            .withColumn("n_succ", F.count(F.lit(1)).over(per_i)))


def pruned_sequence_top_k(seeds: DataFrame, ranked_model: DataFrame, events: DataFrame, k: int = 10,
                          block: int = 256, tie_digits: int | None = None) -> DataFrame:
    """Top-k unseen movies per user from a bounded candidate set, with a proof flag.

    A user who has seen ``n`` distinct movies needs at most ``m = k + n``
    successors of each seed: the first m of a list hold at least k unseen
    movies. Candidates are the union of those lists, scored exactly over all
    seeds. A movie outside every list scores at most the sum over seeds of
    the probability just past position m, so a user whose k-th score beats
    that bound has an exact list (``exact`` is true); other users need the
    full computation. Work per user grows with the user's own history, not
    with the size of the catalog. Rows of the null user are not handled here.
    With ``tie_digits``, scores equal to that many digits rank as ties.

    Returns ``user_id, candidate_movie_id, score, rank, exact``.
    ``ranked_model`` comes from ``rank_successors``.
    """
    seeds = seeds.filter(F.col("user_id").isNotNull())
    seen = (events.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", "movie_id").distinct())
    n_seen = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    seeds_m = (seeds.join(n_seen, "user_id", "left")
               .select("user_id", "i", (F.lit(k) + F.coalesce(F.col("n_seen"), F.lit(0))).alias("m")))
    # Equal-sized blocks of each successor list make the join an equi-join,
    # so each seed reads only the blocks it needs.
    lists = ranked_model.withColumn("block", F.floor((F.col("pos") - 1) / block))
    wanted = seeds_m.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"),
                                                              F.floor((F.col("m") - 1) / block))))
    candidates = (wanted.join(lists, ["i", "block"]).filter(F.col("pos") <= F.col("m"))
                  .select("user_id", F.col("j").alias("candidate_movie_id")).distinct()
                  .join(seen.withColumnRenamed("movie_id", "candidate_movie_id"),
                        ["user_id", "candidate_movie_id"], "left_anti"))
    model = ranked_model.select(F.col("i").alias("_i"), F.col("j").alias("_j"), F.col("p_ij").alias("_p"),
                                F.col("pos").alias("_pos"))
    terms = (candidates.join(seeds_m.select("user_id", "i"), "user_id")
             .join(model, (F.col("i") == F.col("_i")) & F.col("candidate_movie_id").eqNullSafe(F.col("_j")),
                   "left")
             .select("user_id", "candidate_movie_id", F.coalesce(F.col("_p"), F.lit(0.0)).alias("p")))
    scores = terms.groupBy("user_id", "candidate_movie_id").agg(F.sum("p").alias("score"))
    if tie_digits is None:
        ranked, margin = top_k_per_user(scores, k), 1.0
    else:
        tied = scores.withColumn("_tie", significant("score", tie_digits))
        ranked, margin = top_k_per_user(tied, k, score="_tie").drop("_tie"), 1 + 10.0 ** (2 - tie_digits)
    bound = (seeds_m.join(model, (F.col("i") == F.col("_i")) & (F.col("_pos") == F.col("m") + 1), "left")
             .groupBy("user_id").agg(F.sum(F.coalesce(F.col("_p"), F.lit(0.0))).alias("bound")))
    kth = ranked.filter(F.col("rank") == k).select("user_id", F.col("score").alias("kth"))
    exact = (F.col("bound") == 0) | (F.col("kth").isNotNull() & (F.col("kth") > F.col("bound") * margin))
    proof = bound.join(kth, "user_id", "left").select("user_id", F.coalesce(exact, F.lit(False)).alias("exact"))
    return ranked.join(proof, "user_id")
