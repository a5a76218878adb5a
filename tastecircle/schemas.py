"""Declared schemas of the landed tables and of the parsed user record."""

from pyspark.sql import types as T

USER_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TARGET_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("holdout_business_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# The fields of a user record the jobs read. They are parsed as variants so the
# JSON type of each value can be checked: a numeric user_id or a friends value
# that is not an array of strings must be rejected, not coerced to text.
USER_RECORD_DDL = "user_id variant, name variant, friends variant"

CURRENT_USER_RECORDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
])

TABLE_SCHEMAS = {
    "user_lines": USER_LINES,
    "user_dump_updates": USER_LINES,
    "reviews": REVIEWS,
    "target_requests": TARGET_REQUESTS,
}
