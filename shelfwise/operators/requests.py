"""Process clustering requests, assigning a cluster and a segment to each item in the posted JSON array.

Each request is parsed and clustered as a single row, so there is no shuffle and the same code works in batch and
streaming. Only ``cluster_large_requests`` distributes a request's items across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering import kmeans
from shelfwise.functions import json_text
from shelfwise.functions.columns import evaluated_once
from shelfwise.functions.numbers import is_finite
from shelfwise.functions.segments import RULES, SegmentRule
from shelfwise.sources.storage import materialize

_STATUS_CODE_SQL = (
    "CASE reason WHEN 'ok' THEN 200 WHEN 'unknown_endpoint' THEN 404 ELSE 400 END"
)
_ERROR_MESSAGE_SQL = """CASE reason
    WHEN 'unknown_endpoint' THEN 'there is no such endpoint'
    WHEN 'bad_body' THEN 'the body must be one JSON array'
    WHEN 'empty' THEN 'the array has no items'
    WHEN 'bad_item' THEN concat('item ', first_bad_item, ' does not give every feature as a finite number')
END"""


def dispatch_by_endpoint(
    build_expr: Callable[[SegmentRule], Column], rules: Sequence[SegmentRule] = RULES
) -> Column:
    """Return ``build_expr(rule)`` for the rule matching the row's ``endpoint``, or null if none matches."""
    return F.coalesce(
        *(F.when(F.col("endpoint") == rule.name, build_expr(rule)) for rule in rules)
    )


def filter_by_endpoint(requests: DataFrame, rule: SegmentRule) -> DataFrame:
    """Return the requests sent to the rule's endpoint."""
    return requests.filter(F.col("endpoint") == rule.name)


def _parse_mixed_items(tagged_body: str, features: Sequence[str]) -> Column:
    """Parse the features of each array element. Booleans map to 1 and 0; other non-numeric values become null."""
    keys = {name: json_text.STRING_TAG + name for name in features}
    item_type = json_text.object_type(list(keys.values()))

    def to_double(value: Column) -> Column:
        return (
            F.when(value == "true", 1.0)
            .when(value == "false", 0.0)
            .otherwise(value.try_cast("double"))
        )

    objects, elements = (
        F.expr(json_text.parse_strict(tagged_body, f"array<{dtype}>"))
        for dtype in (item_type, "string")
    )
    fallback_items = F.transform(
        elements,
        lambda text: F.from_json(F.when(text.startswith("{"), text), item_type),
    )
    items = F.coalesce(objects, fallback_items)
    return F.transform(
        items,
        lambda item: F.struct(
            *(to_double(item[key]).alias(name) for name, key in keys.items())
        ),
    )


def _with_parsed_items(
    requests: DataFrame, body: Column, features: Sequence[str]
) -> DataFrame:
    """Add ``items`` with one struct of ``features`` per body element, or null if the body is not a single JSON array.

    Most bodies contain only objects with numeric values and are parsed in one pass. The rest need a second parse.
    """
    parsed_df = json_text.with_parsed(
        requests, "items", body, f"array<{json_text.object_type(features, 'double')}>"
    )
    fallback_body = F.when(
        F.isnull("items"), json_text.tag_strings(json_text.shorten_long_keys(body))
    )
    tagged_df = parsed_df.select("*", evaluated_once(fallback_body).alias("other_body"))
    return tagged_df.withColumn(
        "items", F.coalesce("items", _parse_mixed_items("other_body", features))
    )


def validate(requests: DataFrame, rules: Sequence[SegmentRule] = RULES) -> DataFrame:
    """Validate requests, returning ``status``, ``reason``, ``item_count``, ``first_bad_item`` and items as ``points``.

    Each item must provide every feature of the endpoint as a finite number or a boolean. Other fields are ignored.
    Points are zero-padded to the same dimension for all endpoints, which does not affect distances.
    """
    num_dimensions = max(len(rule.features) for rule in rules)

    def build_points(rule: SegmentRule) -> Column:
        padding = [F.lit(0.0)] * (num_dimensions - len(rule.features))
        return F.transform(
            "items",
            lambda item: F.array(*(item[name] for name in rule.features), *padding),
        )

    is_known_endpoint = F.col("endpoint").isin([rule.name for rule in rules])
    features = sorted({name for rule in rules for name in rule.features})
    valid_flags = F.transform(
        "points", lambda point: F.coalesce(F.forall(point, is_finite), F.lit(False))
    )
    reason = (
        F.when(F.isnull("endpoint") | ~is_known_endpoint, "unknown_endpoint")
        .when(F.isnull("points"), "bad_body")
        .when(F.col("item_count") == 0, "empty")
        .when(F.isnotnull("first_bad_item"), "bad_item")
        .otherwise("ok")
    )
    return (
        _with_parsed_items(
            requests, F.when(is_known_endpoint, F.col("request_body")), features
        )
        .select(
            "request_id",
            "endpoint",
            evaluated_once(dispatch_by_endpoint(build_points, rules)).alias("points"),
        )
        .withColumn("item_count", F.array_size("points"))
        .withColumn(
            "first_bad_item",
            F.nullifzero(F.array_position(valid_flags, False)).cast("int"),
        )
        .withColumn("reason", reason)
        .withColumn("status", F.expr(_STATUS_CODE_SQL))
    )


def _validate_and_cluster(
    requests: DataFrame, rules: Sequence[SegmentRule]
) -> DataFrame:
    valid_points = F.when(F.col("status") == 200, F.col("points"))
    cluster_ids = kmeans.cluster_ids(valid_points)
    return validate(requests, rules).withColumns(
        {"error": F.expr(_ERROR_MESSAGE_SQL), "cluster_ids": cluster_ids}
    )


def _explode_items(
    requests: DataFrame, rule: SegmentRule, items: Column, *extra_exprs: str
) -> DataFrame:
    """Explode ``items`` into features from ``points`` plus ``extra_exprs``. A request with no items keeps one row."""
    exploded_df = requests.select(
        "request_id",
        "status",
        "error",
        F.posexplode_outer(items).alias("place", "item"),
    )
    feature_exprs = (
        f"item.points[{index}] AS {name}" for index, name in enumerate(rule.features)
    )
    return exploded_df.selectExpr(
        "request_id",
        "status",
        "error",
        "place + 1 AS item_no",
        *feature_exprs,
        *extra_exprs,
    )


def cluster_requests(requests: DataFrame, rule: SegmentRule) -> DataFrame:
    """Cluster the items of each request to the rule's endpoint, processing each request within a single row.

    Returns one row per item, numbered from 1 in request order, with its features, ``cluster_id`` and
    ``description``. An invalid request produces one row with its ``status`` and an ``error``.
    """
    clustered_df = _validate_and_cluster(filter_by_endpoint(requests, rule), [rule])
    rows = _explode_items(
        clustered_df,
        rule,
        F.arrays_zip("points", "cluster_ids"),
        "item.cluster_ids AS cluster_id",
    )
    return rows.withColumn("description", rule.label())


def cluster_large_requests(requests: DataFrame, rule: SegmentRule) -> DataFrame:
    """Like ``cluster_requests``, but use distributed k-means for requests with too many items for one task."""
    validated_df = validate(filter_by_endpoint(requests, rule), [rule]).withColumn(
        "error", F.expr(_ERROR_MESSAGE_SQL)
    )
    items = _explode_items(
        validated_df, rule, F.when(F.col("status") == 200, F.arrays_zip("points"))
    )
    rows = materialize(items.repartition("request_id", "item_no"))
    labelled_df = kmeans.cluster(
        rows, rule.features, "item_no", ["request_id"]
    ).withColumn("description", rule.label())
    return labelled_df.unionByName(
        rows.filter("status != 200"), allowMissingColumns=True
    )


def _build_response_body(rule: SegmentRule) -> Column:
    def build_item(point: Column, cluster_id: Column) -> Column:
        values = [point[index] for index in range(len(rule.features))]
        features = (value.alias(name) for value, name in zip(values, rule.features))
        return F.struct(
            F.struct(*features, cluster_id.alias("prediction")).alias("features"),
            cluster_id.alias("cluster"),
            rule.segment(*values).alias("description"),
        )

    return F.to_json(F.zip_with("points", "cluster_ids", build_item))


def build_responses(requests: DataFrame) -> DataFrame:
    """Build the JSON ``response_body`` for requests to any endpoint, containing the clustering result or an error."""
    is_valid = F.col("status") == 200
    return _validate_and_cluster(requests, RULES).select(
        "request_id",
        "status",
        F.when(is_valid, F.col("item_count")).otherwise(0).alias("item_count"),
        F.when(is_valid, dispatch_by_endpoint(_build_response_body))
        .otherwise(F.to_json(F.struct("error")))
        .alias("response_body"),
    )
