"""Parsing the raw user dump lines into checked records, rejects and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastecircle.functions import json_checks as J

MALFORMED = "malformed"
BAD_USER_ID = "bad_user_id"
BAD_FRIENDS = "bad_friends"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every dump line with its parsed fields and, when it fails, the first reason.

    Columns: source_file, line_number, line, user_id, name, friends, reason.
    user_id is set only when it is a JSON string, friends only when it is an
    array of strings, name only when it is a string. reason is NULL for lines
    that pass all three tests.
    """
    rec = J.parse_record(F.col("line"))
    parsed = lines.select("source_file", "line_number", "line", rec.alias("rec"))
    user_id = J.as_string(F.col("rec.user_id"))
    friends = J.as_string_array(F.col("rec.friends"))
    reason = (F.when(F.col("rec").isNull(), F.lit(MALFORMED))
              .when(user_id.isNull(), F.lit(BAD_USER_ID))
              .when(friends.isNull(), F.lit(BAD_FRIENDS)))
    return parsed.select(
        "source_file", "line_number", "line",
        user_id.alias("user_id"),
        J.as_string(F.col("rec.name")).alias("name"),
        friends.alias("friends"),
        reason.alias("reason"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that give no friend list, each with one reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("source_file", "line_number", "line", "reason"))


def current_records(parsed: DataFrame) -> DataFrame:
    """The latest readable line of each user (greatest source_file, then line_number).

    A readable line with a string user_id counts even when its friends value
    is unusable; friends is then NULL. Built as one grouped max over a struct,
    so repeated and superseded lines collapse in the map-side partial
    aggregation before the shuffle by user_id.
    """
    latest = F.max(F.struct(
        F.col("source_file"), F.col("line_number"), F.col("name"), F.col("friends")
    )).alias("r")
    return (parsed.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(latest)
            .select("user_id", F.col("r.name").alias("name"), F.col("r.friends").alias("friends"),
                    F.col("r.source_file").alias("source_file"),
                    F.col("r.line_number").alias("line_number")))
