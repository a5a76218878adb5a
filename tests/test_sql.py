"""Queries with a SQL statement of their result, checked against DuckDB over the same tables."""

import os

import duckdb

from tastecircle import jobs
from tastecircle.operators.ratings import TYPED_REVIEWS_SQL


def test_typed_reviews_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM read_parquet('{os.path.join(sf001, 'reviews.parquet')}')")
    want = [tuple(r) for r in con.execute(
        f"SELECT review_id, user_id, business_id, stars_int, usable FROM ({TYPED_REVIEWS_SQL})").fetchall()]
    got = [tuple(r) for r in jobs.typed_reviews(spark, sf001)
           .select("review_id", "user_id", "business_id", "stars_int", "usable").collect()]
    assert sorted(got, key=_sort_key) == sorted(want, key=_sort_key)


def _sort_key(row):
    return tuple("" if v is None else str(v) for v in row)
