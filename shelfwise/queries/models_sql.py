"""DuckDB reference SQL for the queries in ``models`` whose results do not depend on model fitting."""

from shelfwise.queries.common_sql import per_feature
from shelfwise.queries.snapshots_sql import ALL_SNAPSHOT_NAMES, PREPARED_SNAPSHOTS_CTE

TRAINING_STATUS = f"""{PREPARED_SNAPSHOTS_CTE},
gaps AS (
    SELECT snapshot_name, input_rows,
        CASE {per_feature(lambda name: f"WHEN fill_{name} IS NULL THEN '{name}'", " ")} END AS bad_feature
    FROM means),
sizes AS (SELECT snapshot_name, count(*) AS size FROM kept GROUP BY ALL)
SELECT snapshot_name,
    CASE WHEN input_rows IS NULL THEN 'absent' WHEN bad_feature IS NOT NULL THEN 'missing_feature'
        WHEN size IS NULL THEN 'no_rows' ELSE 'trained' END AS status,
    bad_feature, coalesce(input_rows, 0) AS input_rows, coalesce(size, 0) AS training_rows,
    size IS NOT NULL AS model_saved
FROM {ALL_SNAPSHOT_NAMES} LEFT JOIN gaps USING (snapshot_name) LEFT JOIN sizes USING (snapshot_name)
"""
