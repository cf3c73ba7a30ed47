import pytest
from pyspark.sql import functions as F

from cinetrail.operators import integrity
from cinetrail.plans import load
from cinetrail.sources import snapshot
from tests import fixtures


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_tables_have_no_violations(spark):
    t = fixtures.tables(spark)
    assert integrity.null_violations(t).count() == 0
    # The two null imdb ids do not collide.
    assert integrity.duplicate_keys(t).count() == 0
    assert integrity.orphan_rows(t).count() == 0
    assert integrity.domain_violations(t).count() == 0


def test_injected_faults_are_found(spark):
    t = fixtures.tables(
        spark,
        movies=fixtures.MOVIES + [(60, None, "1999")],
        genome_scores=fixtures.GENOME_SCORES + [(10, 1, 0.5)],
        ratings=fixtures.RATINGS + [(1, 99, 3.0, 400), (1, None, 3.0, 401), (2, 10, 10.0, 500),
                                    (2, 20, 9.9, 501)],
    )
    assert _collect(integrity.null_violations(t)) == [("movies", "title", 1)]
    assert _collect(integrity.duplicate_keys(t)) == [("genome_scores", "movie_id,tag_id", "10|1", 2)]
    assert _collect(integrity.orphan_rows(t)) == [("ratings", "movieId", 99, 1)]
    assert _collect(integrity.domain_violations(t)) == [("ratings", "rating_fits", 1)]


def test_relevance_and_year_domains(spark):
    t = fixtures.tables(spark, genome_scores=fixtures.GENOME_SCORES + [(20, 2, 1.5)],
                        movies=fixtures.MOVIES + [(70, "X", "1995.0"), (71, "Y", ""), (72, "Z", " 1999 ")])
    got = {r.rule: r.n for r in integrity.domain_violations(t).collect()}
    assert got == {"relevance_range": 1, "year_integer": 2}


def test_cascade_delete(spark):
    t = fixtures.tables(spark)
    reduced = integrity.cascade_delete(t, "genome_tags", spark.range(3, 4).toDF("tag_id"))
    assert reduced["genome_scores"].count() == len(fixtures.GENOME_SCORES) - 3
    assert reduced["genome_tags"].count() == 2
    with pytest.raises(integrity.DeleteRefused):
        integrity.cascade_delete(t, "movies", spark.range(10, 11).toDF("movie_id"))


def test_row_counts(spark):
    t = fixtures.tables(spark)
    got = {r.t: r.n for r in integrity.table_row_counts(t).collect()}
    assert got["ratings"] == 12 and got["users"] == 6


def _write_raw(spark, folder, **changes):
    for name, df in fixtures.tables(spark, **changes).items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_strict_load_writes_only_clean_data(spark, scratch):
    _write_raw(spark, f"{scratch}/clean")
    counts = load.load_dataset(spark, f"{scratch}/clean", f"{scratch}/typed")
    assert all(r.written and r.n_bad == 0 for r in counts.collect())
    ratings = spark.read.parquet(f"{scratch}/typed/ratings")
    assert sorted(r.rating_id for r in ratings.collect()) == list(range(1, 13))
    assert dict(ratings.dtypes)["rating"] == "decimal(2,1)"
    assert dict(ratings.dtypes)["rated_at"] == "timestamp_ntz"

    _write_raw(spark, f"{scratch}/dirty", movies=fixtures.MOVIES + [(10, "Again", "1995.0")])
    with pytest.raises(load.LoadRejected) as err:
        load.load_dataset(spark, f"{scratch}/dirty", f"{scratch}/typed2")
    bad = {r.table_name: r.n_bad for r in err.value.counts.collect()}
    assert bad["movies"] == 2
    from cinetrail.sources.files import exists
    assert not exists(spark, f"{scratch}/typed2")


def test_quarantine_load_counts_and_orphans(spark, scratch):
    _write_raw(spark, f"{scratch}/raw", movies=fixtures.MOVIES + [(20, "Beta again", "2000"), (50, "Alpha", "2015")],
               ratings=fixtures.RATINGS + [(1, 10, 5.0, 100)])
    counts = {r.table_name: r for r in load.load_with_quarantine(spark, f"{scratch}/raw", f"{scratch}/out").collect()}
    movies = counts["movies"]
    assert (movies.n_rows, movies.n_repeats, movies.n_quarantined, movies.n_kept) == (7, 1, 2, 4)
    for r in counts.values():
        assert r.n_rows == r.n_repeats + r.n_quarantined + r.n_kept
    ratings = counts["ratings"]
    # Ratings keep exact repeats; ratings of the quarantined movie 20 become orphans.
    assert ratings.n_repeats == 0 and ratings.n_quarantined == 3
    q = spark.read.parquet(f"{scratch}/out/quarantine/ratings")
    assert q.filter(F.array_contains("reasons", "ref:movieId->movies")).count() == 3


def test_quarantine_names_every_failed_check(spark, scratch):
    _write_raw(spark, f"{scratch}/raw", ratings=fixtures.RATINGS + [(1, 99, None, 400)],
               movies=fixtures.MOVIES + [(10, None, "1999")])
    load.load_with_quarantine(spark, f"{scratch}/raw", f"{scratch}/out")
    ratings = spark.read.parquet(f"{scratch}/out/quarantine/ratings").collect()
    assert [sorted(r.reasons) for r in ratings] == [["null:rating", "ref:movieId->movies"]]
    # The movie without title shares the key of a sound movie, which stays.
    movies = spark.read.parquet(f"{scratch}/out/quarantine/movies").collect()
    assert [sorted(r.reasons) for r in movies] == [["key:movie_id", "null:title"]]


def test_failed_release_leaves_the_earlier_one(spark, scratch):
    with snapshot.new_release(spark, f"{scratch}/r") as first:
        spark.range(1).write.parquet(f"{first}/t")
    with pytest.raises(ValueError), snapshot.new_release(spark, f"{scratch}/r") as second:
        spark.range(2).write.parquet(f"{second}/t")
        raise ValueError
    assert snapshot.current_version(spark, f"{scratch}/r") == first
    with snapshot.new_release(spark, f"{scratch}/r") as third:
        spark.range(3).write.parquet(f"{third}/t")
    assert snapshot.current_version(spark, f"{scratch}/r") == third
