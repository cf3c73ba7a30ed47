"""Report tables behind the result charts.

Inputs are recommender results (``user_id, movie_id, movie_title, ... score,
rank``) or genre probabilities. Samples of "the first n users" are the n
smallest distinct non-null user ids, not random draws; sample sizes and label
counts are parameters, so every bounded list that reaches the driver (sample
users, pivot labels, histogram bounds) has a size fixed by a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.functions.columns import movie_label
from cinetrail.operators.ranking import catalog


def _movie_col(df: DataFrame) -> str:
    return "movie_id" if "movie_id" in df.columns else "candidate_movie_id"


def result_summary(probs: DataFrame) -> DataFrame:
    """One row: ``n_rows, n_users[, n_genres]`` with exact distinct counts."""
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")]
    if "genre_name" in probs.columns:
        aggs.append(F.countDistinct("genre_name").alias("n_genres"))
    return probs.agg(*aggs)


def label_recommendations(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join titles; ``movie_label`` falls back to the id as decimal text.

    Returns ``user_id, movie_id, movie_title, release_year, movie_label,
    score, rank``; rows whose movie is missing from the catalog stay.
    """
    item = _movie_col(recs)
    rows = recs.select("user_id", F.col(item).alias("movie_id"), "score", "rank")
    return (rows.join(catalog(movies), "movie_id", "left")
            .select("user_id", "movie_id", "movie_title", "release_year",
                    movie_label("movie_title", "movie_id").alias("movie_label"), "score", "rank"))


def first_users(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null user ids (at most n rows)."""
    return (df.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
            .orderBy("user_id").limit(n))


def first_n_users(df: DataFrame, n: int = 50) -> DataFrame:
    """Every row of the ``n`` smallest user ids; columns unchanged."""
    return df.join(F.broadcast(first_users(df, n)), "user_id", "left_semi")


def score_rank_matrix(recs: DataFrame, n_users: int = 50, k: int = 10) -> DataFrame:
    """User x rank pivot of the mean score; a missing cell stays null."""
    wide = (first_n_users(recs, n_users)
            .groupBy("user_id").pivot("rank", list(range(1, k + 1))).agg(F.avg("score")))
    return wide.select("user_id", *[F.col(str(r)).alias(f"rank_{r}") for r in range(1, k + 1)])


def user_top_recommendations(labelled: DataFrame, user_id: int | None = None) -> DataFrame:
    """One user's list in rank order: ``rank, movie_id, movie_label, score``.

    The default user is the smallest non-null user id present.
    """
    if user_id is None:
        pick = F.broadcast(first_users(labelled, 1))
        rows = labelled.join(pick, "user_id", "left_semi")
    else:
        rows = labelled.filter(F.col("user_id") == F.lit(user_id))
    return rows.select("rank", "movie_id", "movie_label", "score").orderBy("rank", "movie_id")


def rank1_leaderboard(recs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies ranked first for the most distinct users (titled rows only)."""
    return (recs.filter((F.col("rank") == 1) & F.col("movie_title").isNotNull())
            .groupBy("movie_id", "movie_title").agg(F.countDistinct("user_id").alias("n_users"))
            .orderBy(F.col("n_users").desc(), F.col("movie_id").asc()).limit(n))


def _rank1_labelled(recs: DataFrame, n_users: int) -> DataFrame:
    sample = first_n_users(recs, n_users)
    return (sample.filter((F.col("rank") == 1) & F.col("movie_title").isNotNull())
            .select("user_id", F.col("movie_title").alias("movie_label")))


def rank1_top_labels(recs: DataFrame, n_users: int = 1000, n_labels: int = 50) -> DataFrame:
    """``movie_label, n``: the most frequent first-ranked titles among the first users.

    Labels are titles compared exactly, so namesakes of different movies merge.
    """
    return (_rank1_labelled(recs, n_users).groupBy("movie_label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("movie_label").asc()).limit(n_labels))


def rank1_indicator_matrix(recs: DataFrame, n_users: int = 1000, n_labels: int = 50) -> DataFrame:
    """Zero-filled ``user_id, movie_label, n`` over the top labels.

    Users keep a row for each of the top labels when at least one of their
    first-ranked titles is among them.
    """
    labels = [r["movie_label"] for r in rank1_top_labels(recs, n_users, n_labels).collect()]
    if not labels:
        return recs.sparkSession.createDataFrame([], "user_id bigint, movie_label string, n bigint")
    counts = (_rank1_labelled(recs, n_users)
              .filter(F.col("movie_label").isin(labels))
              .groupBy("user_id", "movie_label").agg(F.count(F.lit(1)).alias("n")))
    grid = (counts.select("user_id").distinct()
            .select("user_id", F.explode(F.array(*[F.lit(x) for x in labels])).alias("movie_label")))
    return (grid.join(counts, ["user_id", "movie_label"], "left")
            .select("user_id", "movie_label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def rank1_indicator_pivot(matrix: DataFrame) -> DataFrame:
    """Wide form of ``rank1_indicator_matrix``: one column per label.

    Label values become column names as they are (dots, case and spaces
    kept), so read them with backquotes.
    """
    labels = sorted(r["movie_label"] for r in matrix.select("movie_label").distinct().collect())
    return matrix.groupBy("user_id").pivot("movie_label", labels).agg(F.first("n")).fillna(0)


def rank1_running_counts(matrix: DataFrame) -> DataFrame:
    """``user_id, movie_label, cum_count``: running total per label in user-id order."""
    running = (Window.partitionBy("movie_label").orderBy("user_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return matrix.select("user_id", "movie_label", F.sum("n").over(running).cast("long").alias("cum_count"))


def rank1_running_leaders(running: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading labels at each user step, with ``position`` 1..n."""
    order = Window.partitionBy("user_id").orderBy(F.col("cum_count").desc(), F.col("movie_label").asc())
    return (running.withColumn("position", F.row_number().over(order))
            .filter(F.col("position") <= n)
            .withColumn("position", F.col("position").cast("long")))


def genre_probability_matrix(probs: DataFrame, n_users: int = 50) -> DataFrame:
    """Long-form user x genre matrix of mean probability, 0 where missing.

    Only genres present among the sampled users become columns of the grid.
    """
    sample = first_n_users(probs, n_users)
    cells = sample.groupBy("user_id", "genre_name").agg(F.avg("genre_probability").alias("probability"))
    names = [r["genre_name"] for r in sample.select("genre_name").distinct().collect()]
    if not names:
        return probs.sparkSession.createDataFrame([], "user_id bigint, genre_name string, probability double")
    grid = (sample.select("user_id").distinct()
            .select("user_id", F.explode(F.array(*[F.lit(x) for x in names])).alias("genre_name")))
    return (grid.join(cells, ["user_id", "genre_name"], "left")
            .select("user_id", "genre_name", F.coalesce(F.col("probability"), F.lit(0.0)).alias("probability")))


def genre_probability_pivot(matrix: DataFrame) -> DataFrame:
    """Wide form of ``genre_probability_matrix``: one column per genre."""
    names = sorted(r["genre_name"] for r in matrix.select("genre_name").distinct().collect())
    return matrix.groupBy("user_id").pivot("genre_name", names).agg(F.first("probability")).fillna(0.0)


def top_genre_per_user(probs: DataFrame) -> DataFrame:
    """Each user's most probable genre; ties go to the smaller genre name."""
    order = Window.partitionBy("user_id").orderBy(F.col("genre_probability").desc(), F.col("genre_name").asc())
    return (probs.withColumn("_pick", F.row_number().over(order)).filter(F.col("_pick") == 1)
            .select("user_id", "genre_name", "genre_count", "genre_probability"))


def top_genre_distribution(probs: DataFrame) -> DataFrame:
    """``genre_name, n_users``: users per top genre, most common first."""
    return (top_genre_per_user(probs).groupBy("genre_name").agg(F.countDistinct("user_id").alias("n_users"))
            .orderBy(F.col("n_users").desc(), F.col("genre_name").asc()))


def score_by_release_year(recs: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, movie_id, release_year, score`` of top-k rows with a known year."""
    return (recs.filter((F.col("rank") <= k) & F.col("release_year").isNotNull())
            .select("user_id", "movie_id", "release_year", "score"))


def release_year_histogram(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram ``bin, lo, hi, n`` of ``release_year`` over rows.

    Bins span the smallest to the largest year and the last bin holds the
    largest; when all years are equal the range is widened by half a year on
    each side. Empty bins stay with ``n = 0``; an empty input gives no rows.
    Years are integers, so the bin of a year is computed exactly in integers.
    """
    spark = rows.sparkSession
    bounds = rows.agg(F.min("release_year").alias("a"), F.max("release_year").alias("b")).first()
    if bounds is None or bounds["a"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    a, b = int(bounds["a"]), int(bounds["b"])
    year = F.col("release_year").cast("long")
    if a == b:
        lo_edge, width = a - 0.5, 1.0
        bin_of = F.lit(bins // 2)
    else:
        lo_edge, width = float(a), float(b - a)
        bin_of = F.least(F.floor((year - a) * bins / F.lit(b - a)), F.lit(bins - 1))
    counts = rows.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo_edge) + F.col("id") * F.lit(width) / bins).alias("lo"),
        (F.lit(lo_edge) + (F.col("id") + 1) * F.lit(width) / bins).alias("hi"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


def compare_recommenders(sequential: DataFrame, tag: DataFrame, user_id: int | None = 100) -> DataFrame:
    """Side-by-side scores of two recommenders, joined on (user, label).

    Labels are titles (or the id as text), so namesakes match each other and
    every combination appears. A missing score is 0 and ``max_score`` is the
    larger. ``user_id=None`` compares every user, the null user included as
    one user; otherwise rows come ordered by ``max_score``, then label.
    """
    def side(df, name):
        rows = df if user_id is None else df.filter(F.col("user_id") == F.lit(user_id))
        return rows.select(F.col("user_id").alias(f"{name}_user"),
                           movie_label("movie_title", "movie_id").alias(f"{name}_movie"),
                           F.col("score").alias(f"{name}_score"))

    a, b = side(sequential, "a"), side(tag, "b")
    joined = a.join(b, F.col("a_user").eqNullSafe(F.col("b_user")) & (F.col("a_movie") == F.col("b_movie")),
                    "full_outer")
    seq_score = F.coalesce(F.col("a_score"), F.lit(0.0))
    tag_score = F.coalesce(F.col("b_score"), F.lit(0.0))
    out = joined.select(F.coalesce(F.col("a_user"), F.col("b_user")).alias("user_id"),
                        F.coalesce(F.col("a_movie"), F.col("b_movie")).alias("movie"),
                        seq_score.alias("sequence_score"), tag_score.alias("tag_score"),
                        F.greatest(seq_score, tag_score).alias("max_score"))
    if user_id is None:
        return out
    return out.orderBy("max_score", "movie")
