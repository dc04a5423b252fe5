"""DuckDB reference SQL for the queries in ``requests`` whose results do not depend on model fitting."""

from shelfwise.queries.messages_sql import is_strict_json

REQUEST_VALIDATION_RESULTS = f"""
WITH parsed AS MATERIALIZED (
    SELECT request_id,
        CASE endpoint WHEN 'price_rating' THEN ['discounted_price', 'rating']
            WHEN 'rating_count' THEN ['rating', 'rating_count']
            WHEN 'discount' THEN ['discount_percentage'] END AS features,
        CASE WHEN {is_strict_json("request_body")} THEN
            CASE WHEN json_type(request_body) = 'ARRAY' THEN json_extract(request_body, '$[*]') END END AS items
    FROM segment_requests),
posted AS (SELECT request_id, features, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM parsed),
given AS (
    SELECT request_id, item_no, member.type AS type, member.value AS value
    FROM posted, json_each(item) AS member WHERE list_contains(features, member.key)
    QUALIFY row_number() OVER (PARTITION BY request_id, item_no, member.key ORDER BY member.id DESC) = 1),
usable AS (
    SELECT request_id, item_no, count(*) AS numbers FROM given
    WHERE type = 'BOOLEAN' OR (type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(value::VARCHAR AS DOUBLE)))
    GROUP BY ALL),
faults AS (
    SELECT request_id, min(item_no)::INTEGER AS first_bad_item FROM posted LEFT JOIN usable USING (request_id, item_no)
    WHERE coalesce(numbers, 0) < len(features) GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN features IS NULL THEN 'unknown_endpoint' WHEN items IS NULL THEN 'bad_body'
        WHEN len(items) = 0 THEN 'empty' WHEN first_bad_item IS NOT NULL THEN 'bad_item' ELSE 'ok' END AS reason
    FROM parsed LEFT JOIN faults USING (request_id))
SELECT request_id, CASE reason WHEN 'ok' THEN 200 WHEN 'unknown_endpoint' THEN 404 ELSE 400 END AS status, reason,
    CASE WHEN features IS NOT NULL THEN len(items)::INTEGER END AS item_count, first_bad_item
FROM judged
"""
