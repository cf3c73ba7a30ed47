"""Full refresh: load with quarantine, rebuild every result, export the list.

Each run fills a folder of its own with the loaded tables, the transition-model
snapshot, the three result tables and the CSV export. Given a folder from
``new_release``, the run replaces the one before for readers only when it is
complete, and they never mix two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetrail.operators.genres import genre_probabilities
from cinetrail.operators.history import rating_events
from cinetrail.plans.load import load_with_quarantine, read_typed
from cinetrail.plans.recommend import (ranked_sequence_recommendations, tag_recommendations,
                                       transition_model)
from cinetrail.operators.ranking import order_by_user_rank, with_movie_details
from cinetrail.sources.csv_io import export_csv
from cinetrail.sources.snapshot import materialize


def full_refresh(spark: SparkSession, raw_folder: str, run_folder: str) -> DataFrame:
    """Run the whole job; returns ``result, n_rows`` for each written result."""
    load_with_quarantine(spark, raw_folder, f"{run_folder}/load")
    tables = read_typed(spark, f"{run_folder}/load")
    ratings, movies = tables["ratings"], tables["movies"]

    model = materialize(transition_model(ratings), f"{run_folder}/transition_model")
    ranked = ranked_sequence_recommendations(ratings, probabilities=model)
    ranked.write.mode("overwrite").parquet(f"{run_folder}/results/sequential_ranked")
    ranked = spark.read.parquet(f"{run_folder}/results/sequential_ranked")

    outputs = {
        "sequential_recommendations": order_by_user_rank(with_movie_details(ranked, movies)),
        "genre_probabilities": genre_probabilities(rating_events(ratings), tables["movie_genres"],
                                                   tables["genres"]),
        "tag_recommendations": tag_recommendations(ratings, tables["genome_scores"], movies),
    }
    counts = []
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{run_folder}/results/{name}")
        counts.append((name, spark.read.parquet(f"{run_folder}/results/{name}").count()))
    export_path = f"{run_folder}/export/sequential"
    export_csv(ranked, export_path, ["user_id", "candidate_movie_id", "score", "rank"],
               [F.col("user_id").asc_nulls_last(), F.col("rank").asc()])
    n_export = spark.read.option("header", "true").csv(export_path).count()
    counts.append(("sequential_export", n_export))
    return spark.createDataFrame(counts, "result string, n_rows bigint")
