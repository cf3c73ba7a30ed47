import os

import duckdb
import pytest
from cinetrail.plans import stored_reports
from tests.fixtures import tables


def test_reports_come_from_stored_results(spark, scratch):
    t = tables(spark)
    with pytest.raises(FileNotFoundError):
        stored_reports.read_results(spark, f"{scratch}/results")
    stored_reports.store_results(t, f"{scratch}/results")
    stored = stored_reports.read_results(spark, f"{scratch}/results")
    counts = {r.report: r.n_rows for r in stored_reports.write_reports(stored, t["movies"], f"{scratch}/a").collect()}
    again = stored_reports.write_reports(stored, t["movies"], f"{scratch}/b").collect()
    assert len(counts) == 10 and counts == {r.report: r.n_rows for r in again}
    assert counts["top_genre_distribution"] > 0
    assert counts["compare_recommenders"] == 0  # its default user is not in these tables
    # One user's reports, and a user that nobody knows.
    for user, least in ((2, 1), (77, 0)):
        rows = stored_reports.write_reports(stored, t["movies"], f"{scratch}/u{user}", user).collect()
        n = {r.report: r.n_rows for r in rows}
        assert (n["user_top_recommendations"] > 0) == (n["compare_recommenders"] > 0) == bool(least)


def test_missing_column_is_named(spark, scratch):
    version = f"{scratch}/results/version=1"
    for name, columns in stored_reports.RESULTS.items():
        spark.range(1).selectExpr(*[f"id as {c}" for c in columns if c != "score"]).write.parquet(f"{version}/{name}")
    with open(os.path.join(version, "_SUCCESS"), "w"):
        pass
    with pytest.raises(ValueError, match="score"):
        stored_reports.read_results(spark, f"{scratch}/results")
