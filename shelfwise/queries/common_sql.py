"""Shared fragments of the DuckDB reference SQL, which defines expected query results independently of Spark.

The statements are in the ``*_sql`` modules and expect each table to be registered as a view with the same name.
"""

from collections.abc import Callable

from shelfwise.schema import FEATURES

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]*"


def parse_decimal(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if it is invalid."""
    number_pattern = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}({number_pattern}){_WHITESPACE_PATTERN}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    """Build SQL that parses a string expression as a 64-bit integer, or null if it is invalid."""
    return f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}$', 1) AS BIGINT)"


def per_feature(template: Callable[[str], str], separator: str = ", ") -> str:
    """Render a SQL template for each of the five features and join the results with ``separator``."""
    return separator.join(map(template, FEATURES))


def explode_segments(table: str) -> str:
    """Build SQL that emits each row once per rule with non-null features, adding ``rule_name`` and ``description``."""
    return f"""(
        SELECT *, 'price_rating' AS rule_name, {PRICE_LABEL} AS description FROM {table}
        WHERE discounted_price IS NOT NULL AND rating IS NOT NULL
        UNION ALL SELECT *, 'rating_count', {REVIEW_LABEL} FROM {table}
        WHERE rating IS NOT NULL AND rating_count IS NOT NULL
        UNION ALL SELECT *, 'discount', {DISCOUNT_LABEL} FROM {table} WHERE discount_percentage IS NOT NULL)"""


def assign_nearest_center(table: str, key: str) -> str:
    """Build SQL that assigns each row of z-scores to the nearest of the three initial centers."""
    squared_distance = per_feature(
        lambda name: f"(z_{name} - c_{name}) * (z_{name} - c_{name})", " + "
    )
    return f"""(
        SELECT *, {squared_distance} AS squared_distance FROM {table}, {INITIAL_CENTERS}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY squared_distance, cluster_id) = 1)"""


FEATURE_LIST = per_feature(str)
FEATURE_AVERAGES = per_feature(lambda name: f"avg({name}) AS avg_{name}")

INITIAL_CENTERS = f"""(VALUES (0, 0, 0, 0, 0, 1), (1, 0, 0, 1, -2, 0), (2, 3, 3, -1, 0, 0))
    AS centers(cluster_id, {per_feature(lambda name: f"c_{name}")})"""

PRICE_LABEL = """CASE WHEN discounted_price > 500 AND rating < 3 THEN 'High Price, Low Rating'
    WHEN discounted_price < 500 AND rating > 4 THEN 'Low Price, High Rating' ELSE 'Mid Price, Mid Rating' END"""
REVIEW_LABEL = """CASE WHEN rating > 4 AND rating_count > 10000 THEN 'High Rating, High Reviews'
    WHEN rating < 3 AND rating_count < 1000 THEN 'Low Rating, Low Reviews' ELSE 'Mid Rating, Mid Reviews' END"""
DISCOUNT_LABEL = """CASE WHEN discount_percentage > 50 THEN 'High Discount'
    WHEN discount_percentage BETWEEN 30 AND 50 THEN 'Medium Discount' ELSE 'Low Discount' END"""
LABELS = f"{PRICE_LABEL} AS price_label, {REVIEW_LABEL} AS review_label, {DISCOUNT_LABEL} AS discount_label"
