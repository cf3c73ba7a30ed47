from cinetrail.operators import rating_scale, sequence, vocabulary
from cinetrail.schemas import RAW_SCHEMAS


def test_session_pairs_end_at_the_gap(spark):
    rows = [(1, m, 3.0, t) for m, t in ((5, 0), (6, 1800), (7, 3601), (8, 3601))] + [(None, 5, 3.0, 0), (None, 6, 3.0, 1)]
    ratings = spark.createDataFrame(rows, RAW_SCHEMAS["ratings"])
    assert {tuple(r) for r in sequence.session_transition_counts(ratings).collect()} == {(5, 6, 1), (7, 8, 1)}
    everything = {tuple(r) for r in sequence.session_transition_counts(ratings, 10 ** 9).collect()}
    assert everything == {tuple(r) for r in sequence.transition_counts(ratings).collect()}


def test_switch_second_counts_as_after(spark):
    switch = rating_scale.HALF_STARS_FROM
    rows = [(1, 5, 2.0, switch - 1), (None, 5, 4.0, switch), (1, 5, 45.0, switch), (1, 6, None, 0), (1, 7, 1.0, 0)]
    got = rating_scale.rating_scale_shift(spark.createDataFrame(rows, RAW_SCHEMAS["ratings"])).collect()
    assert {tuple(r) for r in got} == {(5, 1, 2.0, 2, 24.5), (7, 1, 1.0, 0, None)}


def test_spellings_of_a_tag_share_a_row(spark):
    rows = [(1, 5, " Caf\xe9  Noir", 0), (2, 5, "café\tnoir", 0), (2, 5, "CAFE NOIR", 1), (1, 5, "  ", 0),
            (1, 5, None, 0), (1, 6, "Stra\xdfe", 0)]
    got = vocabulary.user_tag_vocabulary(spark.createDataFrame(rows, RAW_SCHEMAS["user_tags"])).collect()
    assert {tuple(r) for r in got} == {(5, "cafe noir", 3, 2), (6, "strasse", 1, 1)}


def test_only_unicode_white_space_is_folded(spark):
    rows = [(1, 5, f"a{chr(code)}b", 0) for code in (0x20, 0x85, 0xA0, 0x2003, 0x3000, 0x1C, 0x1F)]
    got = vocabulary.user_tag_vocabulary(spark.createDataFrame(rows, RAW_SCHEMAS["user_tags"])).collect()
    assert {(r.tag, r.n_rows) for r in got} == {("a b", 5), ("a\x1cb", 1), ("a\x1fb", 1)}
