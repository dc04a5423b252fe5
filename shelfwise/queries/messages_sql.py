"""DuckDB reference SQL for the queries in ``messages``."""

from shelfwise.queries.common_sql import parse_decimal, explode_segments
from shelfwise.schema import FEATURES, MESSAGE_FIELDS, SOURCE_COLUMNS

_RAW_FIELD_COLUMNS = ", ".join(
    f"max(text) FILTER (name = '{name}') AS \"{name}\"" for name in MESSAGE_FIELDS
)
_TYPED_COLUMNS = ", ".join(
    f"{parse_decimal(name)} AS {name}" if name in FEATURES else name
    for name in SOURCE_COLUMNS
)


def is_strict_json(text_expr: str) -> str:
    """Build a SQL predicate for RFC 8259 JSON. DuckDB's own check also accepts NaN, infinities and trailing commas."""
    strings_blanked = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({text_expr}) AND NOT regexp_matches({strings_blanked}, '(?i)nan|inf|,\s*[\]}}]'))"


DECODED_TOPIC_CTE = f"""
WITH offsets AS (SELECT DISTINCT *, try(decode(msg_value)) AS body FROM topic_messages),
judged AS (
    SELECT *, CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'bad_utf8'
        WHEN NOT {is_strict_json("body")} THEN 'bad_json'
        WHEN json_type(body) != 'OBJECT' THEN 'not_object' END AS reason
    FROM offsets),
accepted AS MATERIALIZED (SELECT msg_offset, msg_key, msg_time, body FROM judged WHERE reason IS NULL),
members AS (
    SELECT msg_offset, member.key AS name, member.type AS type, member.value ->> '$' AS text
    FROM accepted, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY msg_offset, member.key ORDER BY member.id DESC) = 1),
decoded AS (
    SELECT msg_offset, msg_key, msg_time, {_TYPED_COLUMNS}, "timestamp"
    FROM accepted LEFT JOIN (SELECT msg_offset, {_RAW_FIELD_COLUMNS} FROM members GROUP BY ALL) USING (msg_offset))
"""

DECODED_MESSAGES = rf"""{DECODED_TOPIC_CTE}
SELECT * EXCLUDE (msg_time, "timestamp"),
    CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
        AND "timestamp" >= '0001' THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS sent_at
FROM decoded
"""

REJECTED_MESSAGES = f"""{DECODED_TOPIC_CTE}
SELECT msg_offset, msg_key, msg_time, reason, coalesce(octet_length(msg_value), 0)::INTEGER AS value_bytes
FROM judged WHERE reason IS NOT NULL
"""

FIELD_TYPES = f"""{DECODED_TOPIC_CTE},
expected AS (SELECT unnest({list(MESSAGE_FIELDS)}) AS name),
sightings AS (
    SELECT msg_offset, name,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type
    FROM members
    UNION ALL
    SELECT *, 'absent'
    FROM (SELECT msg_offset, name FROM accepted, expected EXCEPT SELECT msg_offset, name FROM members))
SELECT name AS field_name, json_type, name IN {MESSAGE_FIELDS} AS is_expected,
    count(*) AS message_count, min(msg_offset) AS first_offset
FROM sightings GROUP BY ALL
"""

SOURCE_TOPIC_RECONCILIATION = f"""{DECODED_TOPIC_CTE},
repeats AS (SELECT *, row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY msg_offset) AS sending FROM judged),
delivered AS (
    SELECT msg_key, count(*) FILTER (reason IS NULL) AS good, count(reason) AS bad,
        count(*) FILTER (reason IS NULL AND sending > 1) AS again
    FROM repeats GROUP BY ALL),
stored AS (SELECT product_id, count(*) AS size FROM raw_listings GROUP BY ALL)
SELECT coalesce(product_id, msg_key) AS product_id, coalesce(size, 0) AS source_rows, coalesce(good, 0) AS accepted,
    coalesce(bad, 0) AS rejected, coalesce(again, 0) AS resent,
    ['short', 'match', 'surplus'][sign(coalesce(good, 0) - coalesce(size, 0)) + 2] AS status
FROM stored FULL JOIN delivered ON product_id IS NOT DISTINCT FROM msg_key
"""

SEGMENT_CHANGES = f"""{DECODED_TOPIC_CTE}
SELECT rule_name, msg_offset, msg_key, lag(msg_offset) OVER history AS previous_offset,
    lag(description) OVER history AS old_description, description AS new_description
FROM {explode_segments("decoded")} WHERE msg_key IS NOT NULL
WINDOW history AS (PARTITION BY rule_name, msg_key ORDER BY msg_offset)
QUALIFY old_description != new_description
"""
