"""Number and text formatting for the report and export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, places: int) -> Column:
    """x rounded half away from zero to a fixed number of places, in plain notation.

    round() rounds half up on the shortest decimal form of the double;
    casting to a decimal of that scale prints trailing zeros and never uses
    exponent notation or a negative zero.
    """
    return F.round(x, places).cast(f"decimal(38,{places})").cast("string")


def fixed_or_null(x: Column, places: int) -> Column:
    """As fixed(), but a NULL value prints as the text null."""
    return F.coalesce(fixed(x, places), F.lit("null"))


def cypher_quoted(text: Column) -> Column:
    """Text for a single-quoted Cypher literal: NULL as empty, backslash doubled, apostrophe escaped."""
    t = F.coalesce(text, F.lit(""))
    return F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
