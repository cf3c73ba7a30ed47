"""Each user's best unseen successors, read from the tops of the seeds' successor lists.

The successors of a popular movie are most of the catalog, so scoring them all for each
user who rated it last grows with users times movies. Here a user reads each
seed's list, most probable successors first, only as far as needed: a movie further
down in all lists can't score more than the sum of the last probabilities read. Movies met
in one list only are looked up in the others, if they can still enter the user's
list. Users for whom that bound doesn't prove the list read on, several times as far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.operators.joins import DEFAULT_TASK_ROWS, balanced_join, fits_broadcast
from cinetrail.operators.ranking import top_k_per_user
from cinetrail.session import stage_table

_LAST_ID = (1 << 63) - 1


def best_unseen_successors(seeds: DataFrame, ranked_model: DataFrame, events: DataFrame, k: int = 10,
                           block: int = 64, growth: int = 8, task_rows: int = DEFAULT_TASK_ROWS) -> DataFrame:
    """``user_id, candidate_movie_id, score, rank``: the same lists as scoring every successor.

    ``seeds`` has ``user_id, i, user_rows``; rows without user or movie are left out.
    ``ranked_model`` is a stored table from ``rank_successors``. Lists are read in
    blocks of ``block`` rows, at first as many as hold ``k`` unseen movies for certain, then
    ``growth`` times as many; neither value changes the result.
    """
    n_blocks = F.ceil(F.col("n_succ") / block)
    lengths = ranked_model.filter(F.col("pos") == 1).select("i", n_blocks.alias("n_blocks"))
    waiting = (seeds.filter(F.col("user_id").isNotNull())
               .groupBy("user_id", "i").agg(F.count(F.lit(1)).alias("times"), F.max("user_rows").alias("user_rows"))
               .join(lengths, "i")
               .select("user_id", "i", "times", "n_blocks", F.ceil((F.col("user_rows") + k) / block).alias("depth")))
    lists = ranked_model.select("i", F.floor((F.col("pos") - 1) / block).alias("block"), "j", "p_ij")
    # The last row of each block that another one follows.
    ends = (ranked_model.filter((F.col("pos") % block == 0) & (F.col("pos") < F.col("n_succ")))
            .select("i", (F.col("pos") / block).cast("long").alias("depth"), F.col("p_ij").alias("floor"),
                    F.coalesce("j", F.lit(_LAST_ID)).alias("last")))
    seen = (events.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", F.col("movie_id").alias("j")))
    per_user = Window.partitionBy("user_id")
    found = []
    while True:
        waiting = stage_table(
            waiting.join(ends, ["i", "depth"], "left")
            .withColumn("floor", F.coalesce(F.col("floor") * F.col("times"), F.lit(0.0)))
            .withColumn("rest", F.sum("floor").over(per_user)).withColumn("last", F.max("last").over(per_user)),
            "open-users")
        if waiting.isEmpty():
            break
        near = _near_candidates(waiting, lists, seen, k, task_rows)
        terms = near.join(waiting.select("user_id", "i", "times"), "user_id")
        model = ranked_model.select(F.col("i").alias("_i"), F.col("j").alias("_j"), "p_ij")
        scores = (terms.join(model, (F.col("i") == F.col("_i")) & F.col("j").eqNullSafe(F.col("_j")))
                  .groupBy("user_id", F.col("j").alias("candidate_movie_id"))
                  .agg(F.sum(F.col("times") * F.col("p_ij")).alias("score")))
        best = stage_table(top_k_per_user(scores, k), "best-successors")
        kth = best.filter(F.col("rank") == k).select("user_id", F.col("score").alias("kth"),
                                                     F.col("candidate_movie_id").alias("kth_id"))
        # Successors of equal probability are listed by id, so what follows has higher ids.
        proven = ((F.col("rest") == 0) | (F.col("kth") > F.col("rest"))
                  | ((F.col("kth") == F.col("rest")) & (F.col("kth_id") <= F.col("last"))))
        still = stage_table(waiting.join(kth, "user_id", "left").filter(~F.coalesce(proven, F.lit(False)))
                            .select("user_id", "i", "times", "n_blocks", (F.col("depth") * growth).alias("depth")),
                            "open-users")
        left = still.select("user_id").distinct()
        found.append(best.join(left, "user_id", "left_anti"))
        seen = seen.join(F.broadcast(left) if fits_broadcast(left) else left, "user_id", "left_semi")
        waiting = still
    lists_found = found[0] if found else top_k_per_user(_no_scores(ranked_model), k)
    for more in found[1:]:
        lists_found = lists_found.unionByName(more)
    return lists_found


def _no_scores(model: DataFrame) -> DataFrame:
    return model.sparkSession.createDataFrame([], "user_id long, candidate_movie_id long, score double")


def _near_candidates(waiting: DataFrame, lists: DataFrame, seen: DataFrame, k: int, task_rows: int) -> DataFrame:
    """``user_id, j``: unseen movies from the lists' tops that may be among the user's k best."""
    blocks = F.sequence(F.lit(0).cast("long"), F.least("depth", "n_blocks") - 1)
    wanted = waiting.select("user_id", "i", "times", "floor", "rest", F.explode(blocks).alias("block"))
    read = (balanced_join(wanted, lists, ["i", "block"], ["user_id"], task_rows)
            .select("user_id", "j", (F.col("times") * F.col("p_ij")).alias("p"), "floor", "rest"))
    nothing = F.lit(None).cast("double")
    rated = seen.distinct().select("user_id", "j", nothing.alias("p"), nothing.alias("floor"), nothing.alias("rest"))
    # One shuffle by user serves the sums, the seen movies and the ranking.
    met = (read.unionByName(rated).repartition("user_id").groupBy("user_id", "j")
           .agg(F.sum("p").alias("least"), F.max("rest").alias("rest"), F.sum("floor").alias("floor"),
                F.count_if(F.col("p").isNull()).alias("seen"))
           .filter(F.col("seen") == 0))
    most = F.col("least") + F.col("rest") - F.col("floor")
    order = Window.partitionBy("user_id").orderBy(F.desc("least"))
    kth = F.max(F.when(F.col("at") == k, F.col("least"))).over(Window.partitionBy("user_id"))
    # Sums in another order may differ in their last digits.
    return (met.withColumn("at", F.row_number().over(order)).withColumn("kth", kth)
            .filter(F.col("kth").isNull() | (most * (1 + 1e-9) >= F.col("kth"))).select("user_id", "j"))
