"""DuckDB reference SQL for the ``catalog`` queries that use predefined centers."""

from shelfwise.queries.common_sql import (
    FEATURE_AVERAGES,
    LABELS,
    INITIAL_CENTERS,
    assign_nearest_center,
    per_feature,
    explode_segments,
)

_ASSIGNMENTS_CTE = f"""
WITH points AS (
    SELECT *,
        {per_feature(lambda f: f"coalesce(({f} - avg({f}) OVER ()) / nullif(stddev_samp({f}) OVER (), 0), 0) AS z_{f}")}
    FROM feature_rows WHERE {per_feature(lambda f: f"isfinite({f})", " AND ")}),
assigned AS {assign_nearest_center("points", "row_id")}
"""

STANDARD_SCORES = (
    f"{_ASSIGNMENTS_CTE} SELECT row_id, {per_feature(lambda f: f'z_{f}')} FROM points"
)

NEAREST_CENTERS = f"{_ASSIGNMENTS_CTE} SELECT row_id, product_id, cluster_id, squared_distance FROM assigned"

RECOMPUTED_CENTERS = f"""{_ASSIGNMENTS_CTE},
means AS (
    SELECT cluster_id, count(row_id) AS row_count, coalesce(sum(squared_distance), 0) AS cost_before,
        {per_feature(lambda f: f"centers.c_{f} AS old_{f}, coalesce(avg(z_{f}), max(centers.c_{f})) AS center_{f}")}
    FROM {INITIAL_CENTERS} LEFT JOIN assigned USING (cluster_id) GROUP BY ALL)
SELECT cluster_id, row_count, {per_feature(lambda f: f"center_{f}")},
    sqrt({per_feature(lambda f: f"(center_{f} - old_{f}) ^ 2", " + ")}) AS moved, cost_before,
    coalesce(sum({per_feature(lambda f: f"(z_{f} - center_{f}) ^ 2", " + ")}), 0) AS cost_after
FROM means LEFT JOIN assigned USING (cluster_id) GROUP BY ALL
"""

CLUSTER_STATISTICS = f"""{_ASSIGNMENTS_CTE}
SELECT cluster_id, count(*) AS row_count, {FEATURE_AVERAGES} FROM assigned GROUP BY ALL
"""

CLUSTER_DESCRIPTIONS = f"""{_ASSIGNMENTS_CTE}
SELECT cluster_id, row_count, {LABELS}
FROM (SELECT cluster_id, count(*) AS row_count, {per_feature(lambda f: f"avg({f}) AS {f}")} FROM assigned GROUP BY ALL)
"""

SEGMENT_MIX_BY_CLUSTER = f"""{_ASSIGNMENTS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM assigned)
SELECT cluster_id, rule_name, description, count(*) AS row_count, count(*) / max(size) AS cluster_share
FROM {explode_segments("sized")} GROUP BY ALL
"""

EXTREME_PRODUCTS = f"""{_ASSIGNMENTS_CTE},
products AS (
    SELECT cluster_id, product_id, min(squared_distance) AS nearest, max(squared_distance) AS farthest
    FROM assigned WHERE product_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT cluster_id, 'typical' AS side,
        row_number() OVER (PARTITION BY cluster_id ORDER BY nearest, product_id)::INTEGER AS rank_no,
        product_id, nearest AS squared_distance
    FROM products
    UNION ALL
    SELECT cluster_id, 'unusual',
        row_number() OVER (PARTITION BY cluster_id ORDER BY farthest DESC, product_id)::INTEGER,
        product_id, farthest
    FROM products)
SELECT * FROM ranked WHERE rank_no <= 10
"""
