"""DuckDB reference SQL for the ``listings`` queries."""

from shelfwise.queries.common_sql import (
    FEATURE_AVERAGES,
    LABELS,
    parse_decimal,
    parse_integer,
    per_feature,
    explode_segments,
)
from shelfwise.schema import FEATURES, SOURCE_COLUMNS

_CLEANED_CTE = f"""
WITH parsed AS (
    SELECT *,
        {parse_decimal("regexp_replace(discounted_price, '[₹,]', '', 'g')")} AS parsed_discounted_price,
        {parse_decimal("regexp_replace(actual_price, '[₹,]', '', 'g')")} AS parsed_actual_price,
        {parse_decimal("replace(discount_percentage, '%', '')")} AS parsed_discount_percentage,
        {parse_decimal("rating")} AS parsed_rating,
        {parse_integer("replace(rating_count, ',', '')")} AS parsed_rating_count
    FROM raw_listings),
cleaned AS (
    SELECT row_no, {", ".join(f"coalesce(parsed_{c}, 0) AS {c}" if c in FEATURES else c for c in SOURCE_COLUMNS)}
    FROM parsed)
"""

CLEANED_LISTINGS = f"{_CLEANED_CTE} SELECT * FROM cleaned"

CLEANING_DEFAULTS = _CLEANED_CTE + per_feature(
    lambda name: f"""
    SELECT '{name}' AS feature,
        count(*) FILTER ({name} IS NULL) AS null_cells,
        count(*) FILTER ({name} IS NOT NULL AND parsed_{name} IS NULL) AS unparsable_cells,
        count(parsed_{name}) AS parsed_cells,
        count(*) FILTER (parsed_{name} = 0) AS true_zeros,
        avg(coalesce(parsed_{name}, 0)) AS mean_cleaned,
        avg(parsed_{name}) AS mean_parsed
    FROM parsed""",
    " UNION ALL ",
)

LISTING_THIRDS = """
WITH numbered AS (
    SELECT row_no, product_id, row_number() OVER (ORDER BY row_no) AS record_no,
        ceil(row_number() OVER (ORDER BY row_no) / ceil(count(*) OVER () / 3))::INTEGER AS third
    FROM raw_listings)
SELECT *, ['small', 'medium', 'full'][third] AS first_snapshot FROM numbered
"""

LISTING_SEGMENTS = f"{_CLEANED_CTE} SELECT row_no, product_id, {LABELS} FROM cleaned"

SEGMENT_PROFILE = f"""{_CLEANED_CTE}
SELECT rule_name, description, count(*) AS listing_count, count(DISTINCT product_id) AS product_count,
    {FEATURE_AVERAGES}
FROM {explode_segments("cleaned")} GROUP BY ALL
"""

SEGMENT_MIX_BY_CATEGORY = f"""{_CLEANED_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM cleaned)
SELECT category, rule_name, description, count(*) AS listing_count, count(*) / max(size) AS listing_share
FROM {explode_segments("sized")} GROUP BY ALL
"""
