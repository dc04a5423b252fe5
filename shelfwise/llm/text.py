"""Word patterns and column expressions for splitting and normalizing text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of characters delimited by ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, ASCII digits or non-ASCII characters.
PLAIN_WORD = "[a-zA-Z0-9\x80-\U0010ffff]+"
_PLAIN_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of Unicode version and locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str, pattern: str) -> Column:
    """Extract the words matching ``pattern``. Null text produces an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def lower_plain_words(text: Column | str) -> Column:
    """Split text into ASCII-lowercased words.

    Equivalent to ``split_words(lower_ascii(text), PLAIN_WORD)`` at less than half the cost, since it avoids a regex.
    """
    spaces = " " * len(_PLAIN_SEPARATORS)
    normalized = F.translate(
        null_to_empty(text),
        string.ascii_uppercase + _PLAIN_SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column | str, pattern: str) -> Column:
    """Return the number of words matching ``pattern`` as a bigint."""
    return F.size(split_words(text, pattern)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def range_array(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array column, which is empty unless ``stop`` is positive."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )
