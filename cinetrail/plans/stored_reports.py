"""Reports built from stored results, so that no report rebuilds a model.

``store_results`` keeps the three recommenders' results in one place;
``write_reports`` turns them into one table per chart. Both replace what an
earlier run left only once they are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetrail.operators import reports
from cinetrail.operators.genres import genre_probabilities
from cinetrail.operators.history import rating_events
from cinetrail.operators.ranking import with_movie_details
from cinetrail.plans.recommend import ranked_sequence_recommendations, tag_recommendations
from cinetrail.sources.files import exists
from cinetrail.sources.snapshot import current_version, new_release

TITLED = ("user_id", "movie_id", "movie_title", "release_year", "score", "rank")
# The stored results and the columns that the reports read from each.
RESULTS = {
    "sequential_ranked": ("user_id", "candidate_movie_id", "score", "rank"),
    "next_movie_recommendations": TITLED,
    "tag_recommendations": TITLED,
    "genre_probabilities": ("user_id", "genre_name", "genre_count", "genre_probability"),
}


def store_results(tables: dict[str, DataFrame], path: str) -> None:
    """Compute the sequential, tag and genre results of ``tables`` and store them at ``path``."""
    ratings, movies = tables["ratings"], tables["movies"]
    spark = ratings.sparkSession
    with new_release(spark, path) as out:
        ranked_sequence_recommendations(ratings).write.parquet(f"{out}/sequential_ranked")
        ranked = spark.read.parquet(f"{out}/sequential_ranked")
        with_movie_details(ranked, movies).write.parquet(f"{out}/next_movie_recommendations")
        (tag_recommendations(ratings, tables["genome_scores"], movies, ordered=False)
         .write.parquet(f"{out}/tag_recommendations"))
        (genre_probabilities(rating_events(ratings), tables["movie_genres"], tables["genres"])
         .write.parquet(f"{out}/genre_probabilities"))


def read_results(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The stored results by name; an error names a missing result or column."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored results at {path}")
    found = {}
    for name, columns in RESULTS.items():
        if not exists(spark, f"{version}/{name}"):
            raise FileNotFoundError(f"stored result {name} is missing at {version}")
        found[name] = spark.read.parquet(f"{version}/{name}")
        missing = [column for column in columns if column not in found[name].columns]
        if missing:
            raise ValueError(f"stored result {name} has no column {', '.join(missing)}")
    return found


def write_reports(results: dict[str, DataFrame], movies: DataFrame, path: str,
                  user_id: int | None = None) -> DataFrame:
    """Write one table per report at ``path``; returns ``report, n_rows``.

    ``user_id`` picks the user of the two one-user reports; without it each shows
    its own default user. A user without recommendations gives empty reports.
    """
    sequential, tag = results["next_movie_recommendations"], results["tag_recommendations"]
    genre = results["genre_probabilities"]
    labelled = reports.label_recommendations(results["sequential_ranked"], movies)
    running = reports.rank1_running_counts(reports.rank1_indicator_matrix(sequential))
    years = reports.score_by_release_year(tag)
    compared = {} if user_id is None else {"user_id": user_id}
    tables = {
        "score_rank_matrix": reports.score_rank_matrix(sequential),
        "user_top_recommendations": reports.user_top_recommendations(labelled, user_id),
        "rank1_leaderboard": reports.rank1_leaderboard(sequential),
        "rank1_top_labels": reports.rank1_top_labels(sequential),
        "rank1_running_leaders": reports.rank1_running_leaders(running),
        "genre_probability_matrix": reports.genre_probability_matrix(genre),
        "top_genre_distribution": reports.top_genre_distribution(genre),
        "score_by_release_year": years,
        "release_year_histogram": reports.release_year_histogram(years),
        "compare_recommenders": reports.compare_recommenders(sequential, tag, **compared),
    }
    spark = movies.sparkSession
    counts = []
    with new_release(spark, path) as out:
        for name, table in tables.items():
            table.write.parquet(f"{out}/{name}")
            counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "report string, n_rows bigint")
