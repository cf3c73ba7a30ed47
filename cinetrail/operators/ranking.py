"""The shared tail of both recommenders: drop seen movies, keep the top k per
user, and attach catalog details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetrail.functions.columns import release_year_int
from cinetrail.operators.joins import fits_broadcast


def seen_pairs(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` pairs, collapsed map-side first."""
    return events.select("user_id", "movie_id").distinct()


def exclude_seen(scores: DataFrame, events: DataFrame, item: str = "candidate_movie_id") -> DataFrame:
    """Drop candidates the user has rated at any time, with any rating.

    An anti join on ``(user, movie)``: a null user or a null candidate never
    matches, so nothing counts as seen for them.
    """
    seen = seen_pairs(events).withColumnRenamed("movie_id", item)
    return scores.join(seen, ["user_id", item], "left_anti")


def top_k_per_user(scores: DataFrame, k: int = 10, item: str = "candidate_movie_id",
                   score: str = "score") -> DataFrame:
    """Keep each user's k best rows: score descending, then item ascending.

    Filtering the raw row number lets Spark cut every partition to k rows per
    user before the shuffle (a window group limit).
    """
    order = Window.partitionBy("user_id").orderBy(F.col(score).desc(), F.col(item).asc_nulls_last())
    return (scores.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("long")))


def catalog(movies: DataFrame) -> DataFrame:
    """One row per movie: ``movie_id, movie_title, release_year``.

    Repeated catalog rows collapse to the least ``(title, release_year)``; the
    stored year text becomes an integer when it is one (a trailing '.0'
    allowed), else null.
    """
    cols = set(movies.columns)
    id_col = "movie_id" if "movie_id" in cols else "movieId"
    year = F.col("release_year") if "release_year" in cols else F.lit(None).cast("string")
    least = (movies.select(F.col(id_col).alias("movie_id"), F.struct(F.col("title"), year.alias("year")).alias("row"))
             .groupBy("movie_id").agg(F.min("row").alias("row")))
    year_value = F.col("row.year")
    if dict(movies.dtypes).get("release_year", "string") == "string":
        year_value = release_year_int(year_value)
    return least.select("movie_id", F.col("row.title").alias("movie_title"),
                        year_value.cast("int").alias("release_year"))


def with_movie_details(recs: DataFrame, movies: DataFrame, item: str = "candidate_movie_id") -> DataFrame:
    """Inner-join ranked rows to the catalog, after ranking (ranks may gap).

    Returns ``user_id, movie_id, movie_title, release_year, score, rank``.
    """
    details = catalog(movies).withColumnRenamed("movie_id", item)
    return (recs.join(details, item)
            .select("user_id", F.col(item).alias("movie_id"), "movie_title", "release_year", "score", "rank"))


def order_by_user_rank(recs: DataFrame) -> DataFrame:
    """Present rows by user (null last), then rank."""
    return recs.orderBy(F.col("user_id").asc_nulls_last(), F.col("rank").asc())


def normalize_catalog(movies: DataFrame) -> DataFrame:
    """Bring a catalog to ``movie_id, title, release_year``.

    Accepts ``movie_id`` or, failing that, ``movieId``; fails naming the
    missing column otherwise. The year is kept as stored when present.
    """
    cols = set(movies.columns)
    if "movie_id" in cols:
        id_col = F.col("movie_id")
    elif "movieId" in cols:
        id_col = F.col("movieId")
    else:
        raise ValueError("catalog has neither movie_id nor movieId")
    if "title" not in cols:
        raise ValueError("catalog has no title column")
    year = F.col("release_year") if "release_year" in cols else F.lit(None).cast("string")
    return movies.select(id_col.alias("movie_id"), F.col("title"), year.alias("release_year"))


def unseen_top_k_by_user(fan: DataFrame, events: DataFrame, k: int, partitions: int,
                         tie_digits: int | None = None) -> DataFrame:
    """Sum ``(user_id, candidate_movie_id, p)`` rows, drop seen movies, keep the top k.

    ``fan`` should be hash-partitioned by ``user_id``: the per-(user, movie)
    sum then needs no shuffle of the scored rows. Seen pairs are collapsed
    first and, when they fit the broadcast limit, broadcast to the anti join
    so the sums stay in place for the per-user top k; otherwise the sums are
    shuffled once for the anti join. A null user or a null candidate never
    counts as seen. With ``tie_digits``, scores equal to that many
    decimals rank as ties.
    """
    scored = fan.groupBy("user_id", "candidate_movie_id").agg(F.sum("p").alias("score"))
    seen = (seen_pairs(events.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()))
            .withColumnRenamed("movie_id", "candidate_movie_id"))
    if fits_broadcast(events):  # at least as many rows as seen pairs, and countable without a shuffle
        seen = F.broadcast(seen)
    unseen = scored.join(seen, ["user_id", "candidate_movie_id"], "left_anti")
    if tie_digits is None:
        return top_k_per_user(unseen, k)
    ranked = top_k_per_user(unseen.withColumn("_tie", significant("score", tie_digits)), k, score="_tie")
    return ranked.drop("_tie")


def significant(value: str, digits: int) -> Column:
    """``value`` rounded to so many significant digits, however small it is."""
    size = F.floor(F.log10(F.abs(F.col(value))))
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - size)
    return F.when(F.col(value) == 0, 0.0).otherwise(F.round(F.col(value) * scale) / scale)
