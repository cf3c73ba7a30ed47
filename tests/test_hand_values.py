"""Jobs over the hand-checked tables against values worked out by hand."""

import datetime

import pytest

from cinetrail import jobs
from cinetrail.operators import convert, sequence
from cinetrail.schemas import RAW_SCHEMAS
from tests import fixtures

# The next unseen movies after each user's last two: user, movie, score, rank.
NEXT_MOVIES = [(1, 50, 1.0, 1), (1, 40, 1 / 3, 2), (2, 30, 1 / 3, 1), (4, 30, 2 / 3, 1), (4, 40, 1 / 3, 2),
               (1001, 20, 2 / 3, 1), (1001, 30, 1 / 3, 2)]


@pytest.fixture
def folder(spark, scratch):
    for name, table in fixtures.tables(spark).items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_out_degree(spark):
    counts = sequence.transition_counts(fixtures.tables(spark)["ratings"])
    assert {tuple(r) for r in sequence.out_degree(counts).collect()} == {(10, 3), (20, 3), (30, 1)}


def test_user_tags_from_raw(spark):
    rows = spark.createDataFrame([(1, 10, " Dark  Humour", 951_782_400), (2, 20, None, 0)], RAW_SCHEMAS["user_tags"])
    got = convert.user_tags_from_raw(rows)
    assert got.columns == ["user_id", "movie_id", "tag_text", "tagged_at"]
    assert [tuple(r) for r in got.orderBy("user_id").collect()] == [
        (1, 10, " Dark  Humour", datetime.datetime(2000, 2, 29)), (2, 20, None, datetime.datetime(1970, 1, 1))]


def test_export_is_in_order_with_a_header(spark, folder):
    back = jobs.export_sequential_csv(spark, folder)
    assert [tuple(r) for r in back.orderBy("user_id", "rank").collect()] == [pytest.approx(r) for r in NEXT_MOVIES]
    lines = []
    for path in sorted({r[0] for r in back.selectExpr("input_file_name()").collect()}):
        lines += open(path.removeprefix("file://")).read().splitlines()
    assert lines[0] == "user_id,candidate_movie_id,score,rank"
    assert [line.split(",")[:2] for line in lines if not line.startswith("user_id")] == \
        [[str(user), str(movie)] for user, movie, *_ in NEXT_MOVIES]


def test_full_refresh_writes_every_result(spark, folder):
    counts = {r.result: r.n_rows for r in jobs.full_refresh(spark, folder).collect()}
    assert counts == {"sequential_recommendations": 7, "tag_recommendations": 7, "genre_probabilities": 13,
                      "sequential_export": 7}
