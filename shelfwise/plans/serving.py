"""Serving jobs that process requests and score listings, with or without saved models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering.kmeans import KMeans, with_nearest_center
from shelfwise.clustering.model import Model
from shelfwise.clustering.scaling import with_z_scores
from shelfwise.functions.columns import unpack_array
from shelfwise.functions.geometry import z_score_columns
from shelfwise.functions.segments import RULES, SegmentRule
from shelfwise.operators import listings, requests
from shelfwise.operators.balancing import SizeSplit, spread
from shelfwise.operators.lookup import Lookup, create_local_dataframe
from shelfwise.plans.training import training_set
from shelfwise.schema import build_feature_schema
from shelfwise.sources.models import ModelStore
from shelfwise.sources.storage import VersionedFolder, publish_table

# Maximum request size for a single-task fit. Larger requests use an equivalent distributed fit.
WHOLE_REQUEST_ITEMS = 100_000

SCORED_LISTING_SCHEMA = f"row_no bigint, product_id string, {build_feature_schema('z')}, cluster_id int, {build_feature_schema('center')}"
SCORED_ITEM_SCHEMA = "request_id bigint, item_no int, endpoint string, cluster_id int, centroid array<double>, description string"

# Endpoints cluster on different features. Positional, zero-padded feature columns let them share scans.
_AXIS_COLUMNS = tuple(
    f"axis_{index}" for index in range(max(len(rule.features) for rule in RULES))
)


def _pad_to_max_dimensions(values: Sequence, fill_value: object = 0.0) -> list:
    return [*values, *[fill_value] * (len(_AXIS_COLUMNS) - len(values))]


def serve_endpoint(
    raw_requests: DataFrame, rule: SegmentRule, folder: str
) -> DataFrame:
    """Write one endpoint's responses to the table in ``folder``. Invalid requests get status 400 and an error."""
    spark = raw_requests.sparkSession
    opening_brace_count = F.expr(
        "octet_length(request_body) - octet_length(replace(request_body, '{'))"
    )
    by_size = SizeSplit(
        spread(requests.filter_by_endpoint(raw_requests, rule)),
        opening_brace_count,
        WHOLE_REQUEST_ITEMS,
    )
    responses = requests.cluster_requests(by_size.small, rule)
    with VersionedFolder(spark, folder).publish() as version:
        responses.write.parquet(version.path("table"))
        if by_size.has_large():
            requests.cluster_large_requests(by_size.large, rule).write.parquet(
                version.path("table"), mode="append"
            )
    return spark.read.schema(responses.schema).parquet(version.path("table"))


def score_listings(source: DataFrame, model: Model, folder: str) -> DataFrame:
    """Clean source listings, assign them to the model's clusters and replace the table in ``folder``."""
    features = model.scaler.features
    scored = model.transform(listings.clean(source)).select(
        "row_no",
        "product_id",
        *z_score_columns(features),
        "cluster_id",
        *unpack_array(F.expr("centers[cluster_id]"), "center", features),
    )
    return publish_table(scored, folder)


def train_endpoint_models(
    snapshots: DataFrame, snapshot_name: str, store: ModelStore
) -> bool:
    """Fit and save a model on each endpoint's features. Return False if the snapshot has no training rows."""
    with training_set(snapshots, [snapshot_name]) as data:
        scaler = data.scalers().get(snapshot_name)
        if scaler is None:
            return False
        stack_args = ", ".join(
            f"'{rule.name}', {', '.join(_pad_to_max_dimensions(z_score_columns(rule.features), '0D'))}"
            for rule in RULES
        )
        stack_expr = f"stack({len(RULES)}, {stack_args}) AS (endpoint, {', '.join(z_score_columns(_AXIS_COLUMNS))})"
        points = data.points().selectExpr("record_no", "training_rows", stack_expr)
        fitted = KMeans(_AXIS_COLUMNS, "record_no", ["endpoint"]).fit(points)
    centers = {record["endpoint"]: record["centers"] for record in fitted.records()}
    for rule in RULES:
        unpadded_centers = [
            center[: len(rule.features)] for center in centers[rule.name]
        ]
        store.save(
            rule.name, Model(scaler.restricted_to(rule.features), unpadded_centers)
        )
    return True


def _describe_centroid(rule: SegmentRule) -> Column:
    return rule.label(lambda name: F.get("centroid", rule.features.index(name)))


def score_requests(raw_requests: DataFrame, store: ModelStore) -> DataFrame:
    """Score the items of valid requests with the saved endpoint models, and label each by its cluster's centroid."""
    models = {rule.name: store.load(rule.name) for rule in RULES}
    model_params = create_local_dataframe(
        raw_requests.sparkSession,
        (
            {
                "endpoint": name,
                "scale_mean": _pad_to_max_dimensions(model.scaler.mean),
                "scale_deviation": _pad_to_max_dimensions(model.scaler.deviation),
                "centers": [_pad_to_max_dimensions(center) for center in model.centers],
                "centroids": model.centroids,
            }
            for name, model in models.items()
        ),
        "endpoint string, scale_mean array<double>, scale_deviation array<double>, "
        "centers array<array<double>>, centroids array<array<double>>",
    )
    items = (
        requests.validate(raw_requests)
        .filter("status = 200")
        .select(
            "request_id", "endpoint", F.posexplode("points").alias("place", "point")
        )
        .selectExpr(
            "request_id",
            "endpoint",
            "place",
            *(f"point[{i}] AS {axis}" for i, axis in enumerate(_AXIS_COLUMNS)),
        )
    )
    points = with_z_scores(
        Lookup(model_params, ["endpoint"]).attach(items), _AXIS_COLUMNS
    )
    scored = with_nearest_center(
        points, _AXIS_COLUMNS, max(len(model.centers) for model in models.values())
    ).selectExpr(
        "request_id",
        "place + 1 AS item_no",
        "endpoint",
        "cluster_id",
        "centroids[cluster_id] AS centroid",
    )
    return scored.withColumn(
        "description", requests.dispatch_by_endpoint(_describe_centroid)
    )
