"""DuckDB reference SQL for the results of the queries in ``streams`` after the topic is fully consumed."""

from shelfwise.queries.common_sql import (
    FEATURE_LIST,
    assign_nearest_center,
    per_feature,
    explode_segments,
)
from shelfwise.queries.messages_sql import DECODED_TOPIC_CTE
from shelfwise.queries.snapshots_sql import SCALERS_BY_SNAPSHOT

_NUMBERED_CTE = f"""{DECODED_TOPIC_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY msg_offset) AS record_no, count(*) OVER () AS total FROM decoded),
names AS (SELECT * FROM (VALUES ('small', 1), ('medium', 2), ('full', 3)) AS names(snapshot_name, thirds))
"""

CONSUMED_SNAPSHOTS = f"""{_NUMBERED_CTE}
SELECT snapshot_name, record_no, nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
    {FEATURE_LIST}
FROM numbered JOIN names ON record_no <= thirds * ceil(total / 3)
"""

BOUNDED_SNAPSHOTS = f"""{_NUMBERED_CTE},
totals AS (SELECT count(*) AS expected, least(count(*), (SELECT count(*) FROM accepted)) AS kept FROM raw_listings),
sizes AS (
    SELECT snapshot_name, ceil(thirds * expected / 3)::BIGINT AS milestone,
        least(thirds * ceil(kept / 3), kept)::BIGINT AS row_count
    FROM names, totals)
SELECT snapshot_name, milestone, reached.msg_offset AS milestone_offset, row_count,
    final.msg_offset AS last_offset, final.product_id AS last_product_id
FROM sizes LEFT JOIN numbered AS reached ON reached.record_no = milestone
    LEFT JOIN numbered AS final ON final.record_no = row_count
"""

PROGRESS_LOG = f"""{_NUMBERED_CTE}
SELECT record_no AS running_count, msg_offset, msg_time, 100 * record_no / total AS percent_done
FROM numbered WHERE record_no % 10 = 0 OR record_no = total
"""

RUN_TOTALS = f"""{DECODED_TOPIC_CTE}
SELECT (SELECT count(*) FROM topic_messages) AS delivered,
    (SELECT count(*) - count(DISTINCT msg_offset) FROM topic_messages) AS redelivered,
    count(*) AS accepted, (SELECT count(reason) FROM judged) AS rejected,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    min(msg_time) AS first_time, max(msg_time) AS last_time
FROM accepted
"""

COUNT_BATCHES = f"""{_NUMBERED_CTE}
SELECT ceil(record_no / 1000)::BIGINT AS batch_no, count(*) AS row_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    first(product_id ORDER BY msg_offset) AS first_product_id, last(product_id ORDER BY msg_offset) AS last_product_id
FROM numbered GROUP BY ALL
"""

HOURLY_BATCHES = f"""{DECODED_TOPIC_CTE},
hours AS (SELECT to_timestamp(floor(epoch(msg_time) / 3600) * 3600) AS hour_start, msg_offset FROM accepted)
SELECT hour_start, count(*) AS row_count, (sum(count(*)) OVER (ORDER BY hour_start))::BIGINT AS cumulative_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM hours GROUP BY hour_start
"""

LATEST_LISTINGS = f"""{DECODED_TOPIC_CTE}
SELECT msg_key, msg_offset, msg_time, product_name, category, {FEATURE_LIST} FROM decoded WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key)
"""

DAILY_SEGMENT_COUNTS = f"""{DECODED_TOPIC_CTE}
SELECT make_timestamp(epoch_us(msg_time))::DATE AS msg_date, rule_name, description, count(*) AS message_count
FROM {explode_segments("decoded")} GROUP BY ALL
"""

RUNNING_SCALER = DECODED_TOPIC_CTE + per_feature(
    lambda name: f"""
    SELECT '{name}' AS feature, count({name}) AS present_count, count(*) - count({name}) AS missing_count,
        avg({name}) AS scale_mean, CASE WHEN count({name}) = 1 THEN 0 ELSE stddev_samp({name}) END AS scale_deviation
    FROM decoded""",
    " UNION ALL ",
)

MESSAGE_SCORES = f"""{DECODED_TOPIC_CTE},
points AS (
    SELECT msg_offset, msg_key, {per_feature(lambda f: f"({f} IS NULL)::INTEGER", " + ")} AS filled_cells,
        {per_feature(lambda f: f"coalesce((coalesce({f}, fill_{f}) - mean_{f}) / nullif(sd_{f}, 0), 0) AS z_{f}")}
    FROM decoded, ({SCALERS_BY_SNAPSHOT}) WHERE snapshot_name = 'full')
SELECT msg_offset, msg_key, cluster_id, squared_distance, filled_cells FROM {assign_nearest_center("points", "msg_offset")}
"""
