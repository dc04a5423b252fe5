"""Track how the model changes across cumulative snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering import given_centers
from shelfwise.clustering.given_centers import Centers
from shelfwise.clustering.model import Model
from shelfwise.functions.columns import array_literal
from shelfwise.functions.geometry import z_score_columns
from shelfwise.operators.caching import cached
from shelfwise.operators.lookup import create_local_dataframe
from shelfwise.plans.training import fit_models, training_set
from shelfwise.schema import (
    FEATURES,
    SNAPSHOT_NAMES,
    build_feature_schema,
    to_feature_dict,
)
from shelfwise.sources.models import ModelStore

_AGREEMENT_SCHEMA = (
    "model_name string, cluster_id int, full_cluster_id int, row_count bigint, compared_rows bigint, "
    "center array<double>, full_center array<double>"
)


def warm_start(
    snapshots: DataFrame, initial_centers: Centers, store: ModelStore
) -> DataFrame:
    """Fit and save a model per snapshot, from small to full, initializing each with the previous model's centroids.

    Cluster IDs are stable across models. ``initial_centers`` are z-scores on the first snapshot's scale.
    """
    records, latest_model = [], None
    with training_set(snapshots, SNAPSHOT_NAMES) as data:
        scalers = data.scalers()
        for name in filter(scalers.__contains__, SNAPSHOT_NAMES):
            scaler = scalers[name]
            centers = (
                [scaler.to_scores(centroid) for centroid in latest_model.centroids]
                if latest_model
                else initial_centers
            )
            with cached(
                scaler.transform(data.rows_of(name)).select(*z_score_columns(FEATURES))
            ) as points:
                iterations = list(
                    given_centers.run_lloyd_iterations(points, FEATURES, centers)
                )
            latest_model = Model(scaler, [update.center for update in iterations[-1]])
            store.save(name, latest_model)
            records += [
                {
                    "snapshot_name": name,
                    "rounds": len(iterations),
                    **vars(update),
                    **to_feature_dict("centroid", centroid),
                }
                for update, centroid in zip(iterations[-1], latest_model.centroids)
            ]
    schema = f"snapshot_name string, cluster_id int, rounds int, row_count bigint, {build_feature_schema('centroid')}"
    return create_local_dataframe(snapshots.sparkSession, records, schema)


def compare_with_full(snapshots: DataFrame) -> DataFrame:
    """Cross-tabulate the small and medium models' cluster assignments against the full model's on the full snapshot."""
    with training_set(snapshots, SNAPSHOT_NAMES) as data:
        models, _ = fit_models(data)
    if "full" not in models or len(models) == 1:
        return create_local_dataframe(snapshots.sparkSession, [], _AGREEMENT_SCHEMA)

    df = data.rows_of("full").select(*FEATURES)
    for name, model in models.items():
        df = model.transform(df).selectExpr(*df.columns, f"cluster_id AS in_{name}")

    def get_assigned_center(name: str) -> Column:
        return F.get(
            array_literal(models[name].centers, "array<array<double>>"), f"in_{name}"
        )

    assignments = (
        F.struct(
            F.lit(name).alias("model_name"),
            F.expr(f"in_{name} AS cluster_id"),
            get_assigned_center(name).alias("center"),
        )
        for name in models
        if name != "full"
    )
    compared_rows = next(
        r["training_rows"]
        for r in data.scaling.records()
        if r["snapshot_name"] == "full"
    )
    return (
        df.groupBy(*(f"in_{name}" for name in models))
        .count()
        .select("in_full", "count", F.inline(F.array(*assignments)))
        .groupBy("model_name", "cluster_id", "in_full", "center")
        .agg(F.sum("count").alias("row_count"))
        .select(
            "model_name",
            "cluster_id",
            F.col("in_full").alias("full_cluster_id"),
            "row_count",
            F.lit(compared_rows).cast("bigint").alias("compared_rows"),
            "center",
            get_assigned_center("full").alias("full_center"),
        )
    )
