"""Model selection: compare cluster counts and evaluate models trained on a sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering.kmeans import KMeans
from shelfwise.clustering.quality import with_silhouette
from shelfwise.functions.columns import array_literal, uniform_draw, unpack_array
from shelfwise.operators.lookup import Lookup

_CLUSTER_METRICS = (
    "max(training_rows) AS training_rows",
    "count(*) AS row_count",
    "sum(squared_distance) AS cost",
)


def compare_cluster_counts(
    points: DataFrame, features: Sequence[str], id_column: str, k_values: Sequence[int]
) -> DataFrame:
    """Fit standardized points for each of ``k_values`` in shared scans and return per-cluster metrics.

    ``is_best`` marks the model with the highest mean silhouette score, breaking ties by lowest ``k``.
    """
    trials_df = points.withColumn(
        "k", F.explode(array_literal(list(k_values), "array<int>"))
    )
    estimator = KMeans(features, id_column, keys=["k"], k=max(k_values), k_column="k")
    models = estimator.fit(trials_df)
    scored_df = with_silhouette(
        estimator.assign(trials_df, models), features, max(k_values), ["k"]
    )
    clusters_df = scored_df.groupBy("k", "cluster_id").agg(
        *map(F.expr, _CLUSTER_METRICS), F.sum("silhouette").alias("total")
    )
    metrics_df = clusters_df.groupBy("k").agg(
        F.expr(
            "collect_list(struct(cluster_id, training_rows, row_count, cost)) AS clusters"
        ),
        F.expr("sum(total) / sum(row_count) AS silhouette"),
    )
    metrics_by_k = Lookup(metrics_df, ["k"])
    best = min(
        metrics_by_k.records(),
        key=lambda row: (-row["silhouette"], row["k"]),
        default={"k": None},
    )
    return (
        models.attach(metrics_by_k.table)
        .select("*", F.inline("clusters"))
        .select(
            "k",
            "cluster_id",
            "training_rows",
            "row_count",
            "cost",
            *unpack_array(F.expr("centers[cluster_id]"), "center", features),
            "silhouette",
            (F.col("k") == best["k"]).alias("is_best"),
        )
    )


def fit_sample_and_evaluate(
    points: DataFrame,
    features: Sequence[str],
    id_column: str,
    fraction: float = 0.1,
    min_rows: int = 10_000,
) -> DataFrame:
    """Fit on a uniformly sampled ``fraction`` of the points (at least about ``min_rows``) and evaluate on all."""
    sample_prob = F.least(
        F.lit(1.0),
        F.greatest(F.lit(fraction), F.try_divide(F.lit(min_rows), "training_rows")),
    )
    sample_df = points.filter(uniform_draw(id_column, "sample") < sample_prob)
    estimator = KMeans(features, id_column)
    models = estimator.fit(
        sample_df.withColumn(
            "training_rows", F.ceil(F.col("training_rows") * sample_prob)
        )
    )
    clusters_df = (
        estimator.assign(points, models)
        .groupBy("cluster_id")
        .agg(*map(F.expr, _CLUSTER_METRICS))
    )
    return models.attach(clusters_df).select(
        "cluster_id",
        F.col("training_rows").alias("total_rows"),
        "row_count",
        "cost",
        *unpack_array(F.expr("centers[cluster_id]"), "center", features),
    )
