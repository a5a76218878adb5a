"""Column expressions that parse a dump line and check the JSON types of its fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastecircle.schemas import USER_RECORD_DDL

CORRUPT = "_corrupt_record"

# Single-quoted strings are accepted (some dumps were written as Python
# literals); everything else follows strict JSON, so NaN, unquoted names and
# Python's None fail.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

RECORD_DDL = f"{USER_RECORD_DDL}, {CORRUPT} string"

# Leading or trailing JSON white space (space, tab, carriage return, line feed).
JSON_SPACE_EDGES = r"^[ \t\r\n]+|[ \t\r\n]+$"


def parse_record(line: Column) -> Column:
    """The record's fields as variants; NULL when the line is not exactly one JSON object.

    The parser stops after the first object. Whatever follows it makes the
    text invalid as the only element of an array or as the value of a field,
    so the text must parse in both places too. A line that fails to parse
    carries its text in the corrupt-record field.
    """
    text = F.regexp_replace(line, JSON_SPACE_EDGES, "")
    looks_like_object = text.startswith("{") & text.endswith("}")
    parsed = F.from_json(text, RECORD_DDL, JSON_OPTIONS)
    listed = F.from_json(F.concat(F.lit('{"r":['), text, F.lit("]}")), f"r array<string>, {CORRUPT} string", JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), f"r string, {CORRUPT} string", JSON_OPTIONS)
    alone = listed[CORRUPT].isNull() & (F.size(listed["r"]) == 1) & field[CORRUPT].isNull()
    return F.when(looks_like_object & parsed[CORRUPT].isNull() & alone, parsed)


def json_type(value: Column) -> Column:
    """The JSON type of a variant value, e.g. STRING, BIGINT, ARRAY<STRING>; NULL when absent."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else NULL (numbers are not turned into text)."""
    return F.when(is_json_string(value), F.variant_get(value, "$", "string"))


def as_string_array(value: Column) -> Column:
    """The value as array<string> when it is an array whose elements are all strings, else NULL."""
    kind = json_type(value)
    arr = F.try_variant_get(value, "$", "array<string>")
    all_strings = (kind == F.lit("ARRAY<STRING>")) | (kind == F.lit("ARRAY<VOID>"))
    no_nulls = ~F.exists(arr, lambda x: x.isNull())
    return F.when(F.coalesce(all_strings & no_nulls, F.lit(False)), arr)
