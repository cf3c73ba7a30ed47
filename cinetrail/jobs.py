"""Runnable jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write files put them below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cinetrail.operators import (approx, cleaning, convert, factorization, graph, integrity, lateness, ranking,
                                 rating_scale, reports, row_ids, sequence, similar, vocabulary)
from cinetrail.operators import genres as genre_ops
from cinetrail.operators import tags as tag_ops
from cinetrail.operators.history import rating_events
from cinetrail.plans import evaluation, feed, load, recommend, refresh, stored_reports
from cinetrail.session import scratch_path, stage_table, stored_path
from cinetrail.sources import csv_io
from cinetrail.sources.snapshot import materialize, new_release, read_snapshot
from cinetrail.sources.tables import read_all, read_raw
from cinetrail.streaming import rating_stream


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw(spark, folder, name)


# --- sequential model -------------------------------------------------------

def interaction_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.interaction_sequence(_t(spark, folder, "ratings"))


def consecutive_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.consecutive_pairs(_t(spark, folder, "ratings"))


def transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.transition_counts(_t(spark, folder, "ratings"))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.out_degree(sequence.transition_counts(_t(spark, folder, "ratings")))


def transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.transition_model(_t(spark, folder, "ratings"))


def recent_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.recent_seeds(_t(spark, folder, "ratings"))


def sequence_scores(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.all_sequence_scores(_t(spark, folder, "ratings"))


def next_movie_recommendations(spark: SparkSession, folder: str, rebuild_model: bool = True) -> DataFrame:
    """Every user's next movies; the transition model stays stored as a snapshot of its own.

    With ``rebuild_model=False`` the model comes from the snapshot that an earlier run of this
    job or of ``materialize_transition_model`` left for the folder.
    """
    path = stored_path(spark, "transition-model", folder)
    stored = {"model_path": path} if rebuild_model else {"probabilities": read_snapshot(spark, path)}
    return recommend.next_movie_recommendations(_t(spark, folder, "ratings"), _t(spark, folder, "movies"), **stored)


# --- genre affinity ---------------------------------------------------------

def _genre_inputs(spark, folder):
    return (rating_events(_t(spark, folder, "ratings")), _t(spark, folder, "movie_genres"),
            _t(spark, folder, "genres"))


def user_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return genre_ops.user_genre_counts(*_genre_inputs(spark, folder))


def user_genre_totals(spark: SparkSession, folder: str) -> DataFrame:
    return genre_ops.user_genre_totals(genre_ops.user_genre_counts(*_genre_inputs(spark, folder)))


def genre_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return genre_ops.genre_probabilities(*_genre_inputs(spark, folder))


# --- tag recommender --------------------------------------------------------

def liked_movies(spark: SparkSession, folder: str) -> DataFrame:
    return tag_ops.liked_movies(rating_events(_t(spark, folder, "ratings")))


def user_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    likes = tag_ops.liked_movies(rating_events(_t(spark, folder, "ratings")))
    return tag_ops.user_tag_profile(likes, tag_ops.strong_tags(_t(spark, folder, "genome_scores")))


def tag_scores(spark: SparkSession, folder: str) -> DataFrame:
    likes = tag_ops.liked_movies(rating_events(_t(spark, folder, "ratings")))
    strong = tag_ops.strong_tags(_t(spark, folder, "genome_scores"))
    return tag_ops.tag_scores(tag_ops.user_tag_profile(likes, strong), strong)


def tag_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.tag_recommendations(_t(spark, folder, "ratings"), _t(spark, folder, "genome_scores"),
                                         _t(spark, folder, "movies"))


def tag_recommendations_all_users(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.tag_recommendations(_t(spark, folder, "ratings"), _t(spark, folder, "genome_scores"),
                                         _t(spark, folder, "movies"), max_user_id=None)


# --- reports ----------------------------------------------------------------

def _sequential_titled(spark, folder, stored=False):
    recs = recommend.next_movie_recommendations(_t(spark, folder, "ratings"), _t(spark, folder, "movies"),
                                                ordered=False)
    return stage_table(recs, "sequential-recommendations") if stored else recs


def _sequential_ranked(spark, folder):
    return recommend.ranked_sequence_recommendations(_t(spark, folder, "ratings"))


def _tag_titled(spark, folder, max_user_id=1000):
    return recommend.tag_recommendations(_t(spark, folder, "ratings"), _t(spark, folder, "genome_scores"),
                                         _t(spark, folder, "movies"), max_user_id=max_user_id, ordered=False)


def result_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.result_summary(genre_probabilities(spark, folder))


def label_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.label_recommendations(_sequential_ranked(spark, folder), _t(spark, folder, "movies"))


def first_n_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_n_users(_sequential_titled(spark, folder), 50)


def score_rank_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_rank_matrix(_sequential_titled(spark, folder), 50, 10)


def user_top_recommendations(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    return reports.user_top_recommendations(label_recommendations(spark, folder), user_id)


def rank1_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank1_leaderboard(_sequential_titled(spark, folder), 10)


def rank1_top_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank1_top_labels(_sequential_titled(spark, folder), 1000, 50)


def rank1_indicator_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank1_indicator_matrix(_sequential_titled(spark, folder, stored=True), 1000, 50)


def rank1_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank1_running_counts(rank1_indicator_matrix(spark, folder))


def rank1_running_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank1_running_leaders(rank1_running_counts(spark, folder), 10)


def genre_probability_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_probability_matrix(genre_probabilities(spark, folder), 50)


def top_genre_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_genre_per_user(genre_probabilities(spark, folder))


def top_genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_genre_distribution(genre_probabilities(spark, folder))


def score_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_by_release_year(_tag_titled(spark, folder))


def release_year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    rows = stage_table(reports.score_by_release_year(_tag_titled(spark, folder)), "scored-years")
    return reports.release_year_histogram(rows, 20)


def compare_recommenders(spark: SparkSession, folder: str, user_id: int = 100) -> DataFrame:
    return reports.compare_recommenders(_sequential_titled(spark, folder), _tag_titled(spark, folder), user_id)


def compare_recommenders_all_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compare_recommenders(_sequential_titled(spark, folder), _tag_titled(spark, folder, None),
                                        None)


def refresh_reports(spark: SparkSession, folder: str, user_id: int | None = None, rebuild: bool = True) -> DataFrame:
    """Store the three results, then write ten reports from them; returns the rows of each.

    With ``rebuild=False`` the reports come from the results that an earlier run stored.
    """
    results = stored_path(spark, "results", folder)
    if rebuild:
        stored_reports.store_results(read_all(spark, folder), results)
    return stored_reports.write_reports(stored_reports.read_results(spark, results), _t(spark, folder, "movies"),
                                        stored_path(spark, "reports", folder), user_id)


def recommendation_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unseen movies per registered user, stored in user order so that one list is read alone."""
    rows = feed.recommendation_feed(*[_t(spark, folder, name) for name in ("users", "ratings", "movies", "genome_scores")])
    in_order = rows.repartitionByRange("user_id").sortWithinPartitions("user_id", "position")
    return materialize(in_order, stored_path(spark, "feed", folder))


# --- export and snapshots ---------------------------------------------------

EXPORT_SCHEMA = StructType([StructField("user_id", LongType()), StructField("candidate_movie_id", LongType()),
                            StructField("score", DoubleType()), StructField("rank", LongType())])


def export_sequential_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ranked sequential list as CSV, then read the files back."""
    path = scratch_path(spark, "sequential-export")
    ranked = _sequential_ranked(spark, folder)
    csv_io.export_csv(ranked, path, ["user_id", "candidate_movie_id", "score", "rank"],
                      [F.col("user_id").asc_nulls_last(), F.col("rank").asc()])
    return csv_io.read_table_csv(spark, path, EXPORT_SCHEMA)


def materialize_transition_model(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transition probabilities as a snapshot and read it back."""
    model = recommend.transition_model(_t(spark, folder, "ratings"))
    return materialize(model, stored_path(spark, "transition-model", folder))


# --- loading, conversion and audits ------------------------------------------

def ratings_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return convert.ratings_from_raw(_t(spark, folder, "ratings"))


def user_tags_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return convert.user_tags_from_raw(_t(spark, folder, "user_tags"))


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return row_ids.assign_row_ids(_t(spark, folder, "ratings"), "rating_id", row_ids.ratings_order())


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.table_row_counts(read_all(spark, folder))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.null_violations(read_all(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_keys(read_all(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.orphan_rows(read_all(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.domain_violations(read_all(spark, folder))


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete genome tags 1..10 with their genome scores; write the reduced tables."""
    tables = {"genome_tags": _t(spark, folder, "genome_tags"), "genome_scores": _t(spark, folder, "genome_scores")}
    doomed = spark.range(1, 11).select(F.col("id").alias("tag_id"))
    reduced = integrity.cascade_delete(tables, "genome_tags", doomed)
    out = scratch_path(spark, "cascade-delete")
    rows = []
    for name in ("genome_tags", "genome_scores"):
        reduced[name].write.mode("overwrite").parquet(f"{out}/{name}")
        left = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, tables[name].count() - left, left))
    return spark.createDataFrame(rows, "table_name string, n_removed bigint, n_left bigint")


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load that replaces the one before once complete; returns the counts whether or not it wrote."""
    try:
        with new_release(spark, stored_path(spark, "typed", folder)) as out:
            return load.load_dataset(spark, folder, out)
    except load.LoadRejected as rejected:
        return rejected.counts


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine load; once complete it replaces the one before."""
    with new_release(spark, stored_path(spark, "quarantine-load", folder)) as out:
        return load.load_with_quarantine(spark, folder, out)


def import_csv_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine load of nine comma-separated files ``<table>.csv``; once complete it replaces the one before."""
    with new_release(spark, stored_path(spark, "csv-delivery", folder)) as out:
        return load.import_csv_delivery(spark, folder, out)


def normalize_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.normalize_catalog(_t(spark, folder, "movies"))


def strip_zero_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_columns(_t(spark, folder, "movies"), ["title", "release_year"])


def strip_zero_fraction_naive(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_columns(_t(spark, folder, "movies"), ["title", "release_year"], naive=True)


# --- graph measures, approximate statistics and other models ----------------

def two_hop_transition_scores(spark: SparkSession, folder: str) -> DataFrame:
    return graph.two_hop_transition_scores(_t(spark, folder, "ratings"))


def transition_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.transition_pagerank(graph.transition_edges(_t(spark, folder, "ratings")))


def item_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.item_graph_components(graph.transition_edges(_t(spark, folder, "ratings")))


def approx_users_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_users_per_movie(_t(spark, folder, "ratings"))


def approx_rating_median_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rating_median_per_movie(_t(spark, folder, "ratings"))


def als_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    return factorization.als_recommendations(_t(spark, folder, "ratings"), _t(spark, folder, "movies"))


def recommender_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.recommender_holdout_evaluation(_t(spark, folder, "ratings"),
                                                     _t(spark, folder, "genome_scores"), _t(spark, folder, "movies"))


def session_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.session_transition_counts(_t(spark, folder, "ratings"))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_movies(_t(spark, folder, "ratings"))


def rating_scale_shift(spark: SparkSession, folder: str) -> DataFrame:
    return rating_scale.rating_scale_shift(_t(spark, folder, "ratings"))


def user_tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.user_tag_vocabulary(_t(spark, folder, "user_tags"))


def late_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_ratings(_t(spark, folder, "ratings"))


# --- streams over the ratings files, in batches by size -----------------------

def _ratings_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/ratings.parquet"


def streaming_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rating_stream.streaming_transition_counts(spark, _ratings_path(folder),
                                                     stored_path(spark, "stream-transitions", folder), None)


def streaming_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rating_stream.streaming_genre_counts(spark, _ratings_path(folder), _t(spark, folder, "movie_genres"),
                                                _t(spark, folder, "genres"), stored_path(spark, "stream-genres", folder),
                                                None)


def streaming_next_movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return rating_stream.streaming_next_movie_recommendations(spark, _ratings_path(folder),
                                                              _t(spark, folder, "movies"),
                                                              stored_path(spark, "stream-recs", folder), None)


def streaming_daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rating_stream.streaming_daily_rating_counts(spark, _ratings_path(folder),
                                                       stored_path(spark, "stream-daily", folder), None)


def ratings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return rating_stream.ratings_stream_ingest(spark, _ratings_path(folder), _t(spark, folder, "users"),
                                               _t(spark, folder, "movies"), stored_path(spark, "stream-ingest", folder),
                                               None)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load and rebuild everything; once complete the run replaces the one before."""
    with new_release(spark, stored_path(spark, "full-refresh", folder)) as out:
        return refresh.full_refresh(spark, folder, out)
