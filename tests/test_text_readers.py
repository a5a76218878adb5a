"""Readers of the text written between stages."""

import pytest

from tastecircle.sources import text_files


def test_friend_list_reader_fails_on_unreadable_text(spark):
    good = spark.createDataFrame([("a\t[\"b\",\"c\"]",), ("d\t[]",)], "value string")
    assert sorted(tuple(r) for r in text_files.parse_friend_lists(good).collect()) == [("a", "b"), ("a", "c")]
    # A cut-off line, made up for the test.
    bad = spark.createDataFrame([("a\t[\"b\"",)], "value string")
    with pytest.raises(Exception):
        text_files.parse_friend_lists(bad).collect()
    no_tab = spark.createDataFrame([("a [\"b\"]",)], "value string")
    with pytest.raises(Exception):
        text_files.parse_friend_lists(no_tab).collect()


def test_rating_vector_reader_splits_at_last_colon(spark):
    # Ids made up for the test; one contains a colon.
    lines = spark.createDataFrame([("u1\tb:x:3,c:4",), ("u2\t",), ("u3\tz:5",)], "value string")
    got = sorted(tuple(r) for r in text_files.parse_rating_vectors(lines).collect())
    assert got == [("u1", "b:x", 3), ("u1", "c", 4), ("u3", "z", 5)]


def test_joined_review_reader_keeps_empty_fields_as_null(spark):
    lines = spark.createDataFrame([("u1\t4\tb1\tu1\tAnn",), ("u2\t\tb2\tu2\t",), ("u3\t 5 \t\tu3\tCy",)], "value string")
    got = sorted((tuple(r) for r in text_files.parse_joined_reviews(lines).collect()), key=str)
    assert got == [("u1", 4, "b1"), ("u2", None, "b2"), ("u3", 5, None)]
