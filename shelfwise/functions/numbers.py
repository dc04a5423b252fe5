"""Parse numbers from dirty text.

Spark's casts accept more than plain numbers (``1.5d``, ``inf``, ``0x1p3``), so text is validated against an
explicit pattern first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_PADDING = r"\p{IsWhite_Space}*+"

# Formatting characters in source exports, stripped from each feature before parsing.
FORMATTING_CHARS = {
    "discounted_price": "₹,",
    "actual_price": "₹,",
    "discount_percentage": "%",
    "rating": "",
    "rating_count": ",",
}


def _extract_trimmed_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it matches the pattern, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A{_PADDING}({pattern}){_PADDING}\z", 1)


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above all other values."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves a finite number and turns an infinite one into NaN. Unlike a CASE it references
    # the expression once, so upstream parsing is not repeated.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal, ignoring surrounding Unicode whitespace; return null if invalid."""
    return finite_or_null(_extract_trimmed_match(text, _DECIMAL).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding Unicode whitespace; return null if invalid."""
    return _extract_trimmed_match(text, _INTEGER).try_cast("bigint")


def parse_source_feature(feature: str) -> Column:
    """Parse a formatted source value such as ``₹1,099``, ``64%`` or ``24,269``; return null if invalid."""
    text = F.col(feature)
    for char in FORMATTING_CHARS[feature]:
        text = F.replace(text, F.lit(char))
    return parse_integer(text) if feature == "rating_count" else parse_decimal(text)


def clean_feature(feature: str, default: float = 0) -> Column:
    """Parse a source value, falling back to ``default`` if it is missing or unparsable."""
    return F.coalesce(parse_source_feature(feature), F.lit(default))


def clean_numeric_feature(feature: str, default: float = 0) -> Column:
    """Clean an already numeric column like ``clean_feature``. Counts are truncated to integers."""
    number = F.col(feature)
    cast_value = (
        number.try_cast("bigint")
        if feature == "rating_count"
        else finite_or_null(number.cast("double"))
    )
    return F.coalesce(cast_value, F.lit(default))
