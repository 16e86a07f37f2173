"""Lenient casts for dirty text fields.

They return NULL for unparsable text instead of failing, whatever the session's
ANSI setting, so a single bad value never aborts a month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; the fraction is dropped.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def lenient_int(text: Column) -> Column:
    """Text to INT: trims spaces, accepts '6' or '6.0' (fraction dropped), else NULL."""
    return F.regexp_extract(F.trim(text), INTEGER_TEXT, 1).try_cast("int")


def lenient_float(text: Column) -> Column:
    """Text to 32-bit FLOAT after trimming spaces; unparsable text gives NULL."""
    return F.trim(text).try_cast("float")


def lenient_double(text: Column) -> Column:
    """Text to DOUBLE after trimming spaces; unparsable text gives NULL."""
    return F.trim(text).try_cast("double")


def strip_trailing_underscores(text: Column) -> Column:
    """When the text ends in '_', removes every '_' in it; other text is unchanged."""
    return F.when(text.endswith("_"), F.replace(text, F.lit("_"), F.lit(""))).otherwise(text)


def is_integer_text(text: Column) -> Column:
    """True when the trimmed text is an integer with an optional fraction."""
    return F.trim(text).rlike(INTEGER_TEXT)
