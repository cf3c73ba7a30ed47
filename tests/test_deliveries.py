"""Deliveries applied one by one leave what a single load of all their rows leaves."""

import pytest
from pyspark.sql import functions as F

from cinetrail.plans import deliveries, load
from cinetrail.sources.snapshot import current_version
from tests import fixtures


def contents(spark, folder):
    """All typed and quarantined rows; the order of failed checks is the same too."""
    return {(kind, name): sorted(map(repr, spark.read.parquet(f"{folder}/{kind}/{name}").collect()))
            for kind in ("tables", "quarantine") for name in load.TABLE_ORDER}


def two_deliveries(spark):
    """Made up so that rows are released, withdrawn, replaced and repeated, and the rows that are left in the end."""
    first = fixtures.tables(
        spark, users=[u for u in fixtures.USERS if u != (4,)],
        movies=[(10, "Alfa", "1995"), (20, "Beta", "2000"), (30, "Gamma", None), (50, "Alpha", "2015"),
                (50, "Alpha again", "2015"), (60, "Zeta", "1990")],
        ratings=fixtures.RATINGS + [(5, 60, 3.0, 1), (5, 60, 3.0, 1), (5, None, 3.0, 2)],
        user_tags=fixtures.USER_TAGS + [(4, 10, "early", 5), (2, 40, "early", 6)])
    second = {name: df for name, df in fixtures.tables(
        spark, users=[(4,)], ratings=[(4, 10, 2.0, 50), (5, 60, 3.0, 1), (1, 10, 99.0, 7)],
        movies=[(10, "Alpha", "1995"), (40, "Delta", "2010"), (50, "Alpha", "2015"), (60, None, "1990")],
        user_tags=[(4, 10, "early", 5), (1, 10, "classic", 100), (2, 40, "late", 7)]).items()
        if name in ("users", "ratings", "movies", "user_tags")}
    final = {name: df.unionByName(second[name]) if name in second else df for name, df in first.items()}
    final["movies"] = first["movies"].filter("movie_id not in (10, 40, 50, 60)").unionByName(second["movies"])
    return first, second, final


def test_two_deliveries_equal_one_load(spark, scratch):
    first, second, final = two_deliveries(spark)
    store = f"{scratch}/store"
    founded = {r.table_name: r for r in deliveries.apply_delivery(spark, first, store, "a").collect()}
    load.quarantine_load(first, f"{scratch}/first")
    assert contents(spark, current_version(spark, store)) == contents(spark, f"{scratch}/first")
    assert all(r.n_before == r.n_released == 0 for r in founded.values())

    counts = {r.table_name: r for r in deliveries.apply_delivery(spark, second, store, "b").collect()}
    load.quarantine_load(final, f"{scratch}/final")
    version = current_version(spark, store)
    assert contents(spark, version) == contents(spark, f"{scratch}/final")
    assert {n: r.n_before for n, r in counts.items()} == {n: r.n_after for n, r in founded.items()}
    # Movie 50 had two rows; the delivered one is as one of them was.
    assert (counts["movies"].n_before, counts["movies"].n_released, counts["movies"].n_after) == (4, 1, 5)
    # Released: two ratings of user 4 and those of movies 40 and 50. Withdrawn: those of movie 60.
    assert counts["ratings"].n_released == 4
    withdrawn = spark.read.parquet(f"{version}/quarantine/ratings").filter("movieId = 60")
    assert [r.reasons for r in withdrawn.collect()] == [["ref:movieId->movies"]] * 3
    assert (counts["user_tags"].n_before, counts["user_tags"].n_released, counts["user_tags"].n_after) == (1, 2, 4)

    again = deliveries.apply_delivery(spark, second, store, "b").collect()
    assert {r.table_name: r for r in again} == counts
    assert current_version(spark, store) == version


def test_failed_delivery_is_completed_by_a_rerun(spark, scratch, monkeypatch):
    first, second, final = two_deliveries(spark)
    store = f"{scratch}/store"
    deliveries.apply_delivery(spark, first, store, "a")
    before = current_version(spark, store)
    write = deliveries.write_judged

    def fail_late(name, *rest):
        if name == "ratings":
            raise RuntimeError("stopped on purpose")
        return write(name, *rest)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(deliveries, "write_judged", fail_late)
        deliveries.apply_delivery(spark, second, store, "b")
    assert current_version(spark, store) == before  # readers still see the whole earlier version
    deliveries.apply_delivery(spark, second, store, "b")
    load.quarantine_load(final, f"{scratch}/final")
    assert contents(spark, current_version(spark, store)) == contents(spark, f"{scratch}/final")


def test_empty_delivery_changes_no_row(spark, scratch):
    store = f"{scratch}/store"
    deliveries.apply_delivery(spark, fixtures.tables(spark), store, "a")
    before = contents(spark, current_version(spark, store))
    counts = deliveries.apply_delivery(spark, {}, store, "nothing")
    assert counts.filter(F.col("n_before") != F.col("n_after")).count() == 0
    assert contents(spark, current_version(spark, store)) == before
