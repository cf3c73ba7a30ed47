import os
import re

import pytest
from pyspark.sql import functions as F

from cinetrail.functions.columns import release_year_int, strip_zero_fraction, strip_zero_fraction_naive
from cinetrail.operators.ranking import normalize_catalog
from cinetrail.sources import snapshot

CASES = ["1995.0", "4.05", "10.00", "1.0.0", "a.0", "Web 2.0 Story", "x١.0", None, ""]


def _python_clean(s):
    return None if s is None else re.sub(r"(?<=\d)\.0(?!\d)", "", s)


def test_strip_zero_fraction_matches_python(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "v string")
    got = [r[0] for r in df.select(strip_zero_fraction("v")).collect()]
    assert got == [_python_clean(c) for c in CASES]
    naive = [r[0] for r in df.select(strip_zero_fraction_naive("v")).collect()]
    assert naive[:6] == ["1995", "45", "100", "1", "a", "Web 2 Story"]


def test_release_year_parsing(spark):
    df = spark.createDataFrame([("1995",), ("1995.0",), (" 2001 ",), ("19??",), ("",), (None,), ("unknown",)],
                               "y string")
    assert [r[0] for r in df.select(release_year_int("y")).collect()] == [1995, 1995, 2001, None, None, None, None]


def test_snapshot_replaces_whole(spark, scratch):
    path = f"{scratch}/snap"
    snapshot.write_snapshot(spark.range(3), path)
    snapshot.write_snapshot(spark.range(5), path)
    assert snapshot.read_snapshot(spark, path).count() == 5


def test_normalize_catalog_accepts_camel_case(spark):
    df = spark.createDataFrame([(1, "A")], "movieId long, title string")
    assert normalize_catalog(df).columns == ["movie_id", "title", "release_year"]
    with pytest.raises(ValueError, match="movie_id"):
        normalize_catalog(spark.createDataFrame([(1, "A")], "id long, title string"))
    assert F is not None
