"""DuckDB reference SQL for the queries in ``snapshots``."""

from shelfwise.queries.common_sql import FEATURE_LIST, parse_decimal, per_feature
from shelfwise.schema import FEATURES, SOURCE_COLUMNS

_DATA_COLUMNS = (*SOURCE_COLUMNS, "sent_at")
_SNAPSHOT_PAIRS = (
    "(VALUES ('small', 'medium'), ('medium', 'full')) AS pairs(smaller, larger)"
)

ALL_SNAPSHOT_NAMES = "(SELECT snapshot_name FROM snapshot_rows UNION SELECT unnest(['small', 'medium', 'full']))"

PREPARED_SNAPSHOTS_CTE = f"""
WITH typed AS (
    SELECT snapshot_name, record_no, product_id, {per_feature(lambda f: f"{parse_decimal(f)} AS {f}")} FROM snapshot_rows),
means AS (
    SELECT snapshot_name, count(*) AS input_rows,
        {per_feature(lambda f: f"least(greatest(avg({f}), min({f})), max({f})) AS fill_{f}")}
    FROM typed GROUP BY ALL),
filled AS (
    SELECT snapshot_name, record_no, product_id, {per_feature(lambda f: f"coalesce({f}, fill_{f}) AS {f}")},
        {per_feature(lambda f: f"(typed.{f} IS NULL)::INTEGER", " + ")} AS filled_cells
    FROM typed JOIN means USING (snapshot_name) WHERE {per_feature(lambda f: f"fill_{f} IS NOT NULL", " AND ")}),
kept AS (SELECT * FROM filled WHERE discount_percentage BETWEEN 0 AND 100)
"""

SCALERS_BY_SNAPSHOT = f"""{PREPARED_SNAPSHOTS_CTE}
SELECT snapshot_name, count(*) AS training_rows,
    {per_feature(lambda f: f"fill_{f}, avg({f}) AS mean_{f}, coalesce(stddev_samp({f}), 0) AS sd_{f}")}
FROM kept JOIN means USING (snapshot_name) GROUP BY ALL
"""

TRAINING_ROWS = f"{PREPARED_SNAPSHOTS_CTE} SELECT * FROM kept"

SNAPSHOT_SCALERS = f"WITH scalers AS ({SCALERS_BY_SNAPSHOT})" + per_feature(
    lambda name: f"""
    SELECT snapshot_name, '{name}' AS feature, training_rows, fill_{name} AS fill_value,
        mean_{name} AS scale_mean, sd_{name} AS scale_deviation
    FROM scalers""",
    " UNION ALL ",
)

TYPED_SNAPSHOT_ROWS = f"""
SELECT snapshot_name, record_no,
    {", ".join(f"{parse_decimal(col) if col in FEATURES else f"nullif({col}, '')"} AS {col}" for col in _DATA_COLUMNS)}
FROM snapshot_rows
"""

SNAPSHOT_INVENTORY = f"""
SELECT snapshot_name, snapshot_name IN ('small', 'medium', 'full') AS is_required,
    count(record_no) > 0 AS is_present, count(record_no) AS row_count,
    first(product_id ORDER BY record_no) AS first_product_id, last(product_id ORDER BY record_no) AS last_product_id,
    bool_and(count(record_no) > 0) OVER () AS all_ready
FROM {ALL_SNAPSHOT_NAMES} LEFT JOIN snapshot_rows USING (snapshot_name) GROUP BY snapshot_name
"""

PREFIX_MISMATCHES = f"""
WITH wanted AS (
    SELECT DISTINCT smaller, larger, record_no FROM {_SNAPSHOT_PAIRS} JOIN snapshot_rows ON snapshot_name IN (smaller, larger)
    WHERE record_no <= (SELECT max(record_no) FROM snapshot_rows WHERE snapshot_name = smaller)),
compared AS (
    SELECT smaller AS smaller_snapshot, larger AS larger_snapshot, wanted.record_no,
        CASE WHEN b.record_no IS NULL THEN 'only_in_smaller' WHEN a.record_no IS NULL THEN 'only_in_larger'
            ELSE 'differs' END AS problem,
        CASE WHEN a.record_no = b.record_no
            THEN {" + ".join(f"(a.{col} IS DISTINCT FROM b.{col})::INTEGER" for col in _DATA_COLUMNS)}
            END AS differing_cells
    FROM wanted LEFT JOIN snapshot_rows AS a ON a.snapshot_name = smaller AND a.record_no = wanted.record_no
        LEFT JOIN snapshot_rows AS b ON b.snapshot_name = larger AND b.record_no = wanted.record_no)
SELECT * FROM compared WHERE differing_cells IS DISTINCT FROM 0
"""

MISSING_CELLS = per_feature(
    lambda name: f"""
    SELECT snapshot_name, '{name}' AS feature, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_cells,
        count(cell) FILTER (number IS NULL) AS unparsable_cells, count(*) FILTER (number IS NULL) AS missing_cells,
        avg(number) AS fill_value
    FROM (SELECT snapshot_name, {name} AS cell, {parse_decimal(name)} AS number FROM snapshot_rows) GROUP BY snapshot_name""",
    " UNION ALL ",
)

OUT_OF_RANGE_ROWS = f"""{PREPARED_SNAPSHOTS_CTE}
SELECT snapshot_name, record_no, product_id, discount_percentage, rating,
    (discount_percentage NOT BETWEEN 0 AND 100) IS TRUE AS bad_discount,
    (rating NOT BETWEEN 0 AND 5) IS TRUE AS bad_rating,
    (coalesce(discount_percentage, fill_discount_percentage) BETWEEN 0 AND 100) IS TRUE AS passes_filter
FROM typed JOIN means USING (snapshot_name) WHERE bad_discount OR bad_rating
"""

FEATURE_DRIFT = f"""{PREPARED_SNAPSHOTS_CTE},
cells AS (
    SELECT smaller, larger, feature, value,
        CASE WHEN snapshot_name = smaller THEN value END AS earlier,
        CASE WHEN snapshot_name = larger THEN value END AS later
    FROM kept UNPIVOT (value FOR feature IN ({FEATURE_LIST})) JOIN {_SNAPSHOT_PAIRS} ON snapshot_name IN (smaller, larger)),
gaps AS (
    SELECT *, count(earlier) OVER upto / count(earlier) OVER whole
        - count(later) OVER upto / count(later) OVER whole AS gap
    FROM cells WINDOW whole AS (PARTITION BY smaller, feature), upto AS (PARTITION BY smaller, feature ORDER BY value))
SELECT smaller AS from_snapshot, larger AS to_snapshot, feature,
    avg(earlier) AS from_mean, avg(later) AS to_mean, max(abs(gap)) AS max_gap
FROM gaps GROUP BY ALL HAVING count(earlier) > 0 AND count(later) > 0
"""
