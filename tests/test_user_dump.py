"""Parsing dump lines: single cases and the whole landed tables against a plain-Python reader."""

import pytest

from tastecircle import jobs
from tastecircle.sources import user_dump

from tests import brute

# Irregular lines made up for the test, with the expected outcome.
CASES = [
    ('{"user_id":"a","friends":[]}', None),
    ('{"user_id":"a"}', "bad_friends"),
    ('{"user_id":"a","friends":"b, c"}', "bad_friends"),
    ('{"user_id":null,"friends":[]}', "bad_user_id"),
    ('{"user_id":7,"friends":["b"]}', "bad_user_id"),
    ('{"user_id":"a","friends":["b"', "malformed"),
    ("{'user_id':'a','friends':['b'], 'name': \"B'Ael\"}", None),
    ('{"user_id":"a","friends":["b"],}', "malformed"),
    ('{"user_id":"a","friends":["b", 3]}', "bad_friends"),
    ('{"user_id":"a","friends":["b", null]}', "bad_friends"),
    ("{'user_id': 'a', 'friends': ['b'], 'name': None}", "malformed"),
    ('   ', "malformed"),
    ('', "malformed"),
    ('[1, 2]', "malformed"),
    ('{"user_id":"a","friends":["b"]} trailing', "malformed"),
    ('{"user_id":"a","friends":["b"]}{"user_id":"c","friends":[]}', "malformed"),
    ('{"user_id":"a","friends":["b"]} {"user_id":"c","friends":[]}', "malformed"),
    ('{"user_id":"a","friends":["b"]}}', "malformed"),
    ('{"user_id":"a","friends":["b"]} junk }', "malformed"),
    ('{"user_id":"a","friends":["b"]}],[{"user_id":"c","friends":[]}', "malformed"),
    ('{"user_id":"a","friends":["b"]},"x":{"user_id":"c","friends":[]}', "malformed"),
    ('{"user_id":"a","friends":["b"],"x":NaN}', "malformed"),
    ('  {"user_id":"a","friends":["b"],"name":"\\u00e9t\\u00e9"}  ', None),
    ('{"user_id":"a","friends":"None"}', "bad_friends"),
    ('{"fans": 1}', "bad_user_id"),
    ('\t{"user_id":"a","friends":["b"]}\r', None),
    ('\r\n', "malformed"),
]


def test_reasons(spark):
    df = spark.createDataFrame([("f.json", i + 1, line) for i, (line, _) in enumerate(CASES)],
                               "source_file string, line_number long, line string")
    got = {r["line_number"]: r for r in user_dump.parse_lines(df).collect()}
    for i, (line, reason) in enumerate(CASES):
        assert got[i + 1]["reason"] == reason, line


def test_name_is_decoded_and_kept(spark):
    df = spark.createDataFrame([("f.json", 1, '{"user_id":"a","friends":[],"name":"  Z\\u00e9 "}'),
                                ("f.json", 2, '{"user_id":"b","friends":[],"name":12}')],
                               "source_file string, line_number long, line string")
    got = {r["user_id"]: r["name"] for r in user_dump.current_records(user_dump.parse_lines(df)).collect()}
    assert got == {"a": "  Zé ", "b": None}


def test_latest_line_wins(spark):
    rows = [("users-2026-01-01-000.json", 5, '{"user_id":"a","name":"old","friends":["x"]}'),
            ("users-2026-02-01-000.json", 1, '{"user_id":"a","name":"new","friends":["y"]}'),
            ("users-2026-02-01-000.json", 2, '{"user_id":"a","name":"newer"}')]
    df = spark.createDataFrame(rows, "source_file string, line_number long, line string")
    rec = user_dump.current_records(user_dump.parse_lines(df)).collect()
    assert len(rec) == 1 and rec[0]["name"] == "newer" and rec[0]["friends"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables_match_plain_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    world = brute.World(data_dir)
    rejected = {(r["source_file"], r["line_number"]): r["reason"]
                for r in jobs.rejected_user_lines(spark, data_dir).collect()}
    expected = {(r["source_file"], r["line_number"]): r["reason"] for r in world.parsed if r["reason"]}
    assert rejected == expected
    records = {r["user_id"]: (r["name"], r["friends"], r["source_file"], r["line_number"])
               for r in jobs.current_user_records(spark, data_dir).collect()}
    expected_records = {u: (r["name"], r["friends"], r["source_file"], r["line_number"])
                        for u, r in world.records.items()}
    assert records == expected_records
    # Law: every line is either rejected or passes all three tests.
    assert len(world.lines) == len(rejected) + sum(1 for r in world.parsed if r["reason"] is None)
