"""Silhouette scores for measuring cluster separation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import geometry
from shelfwise.operators.lookup import Lookup


def _summarize_clusters(
    assigned_df: DataFrame, features: Sequence[str], k: int, keys: Sequence[str]
) -> Lookup:
    """Compute per-group ``_sizes``, ``_means`` and ``_variances`` arrays indexed by cluster (null if it is empty)."""
    clusters_df = assigned_df.groupBy(*keys, "cluster_id").agg(
        F.expr("count(*) AS _sizes"),
        F.expr(f"{geometry.mean_point(features)} AS _means"),
        F.expr(
            f"{' + '.join(f'var_pop({score})' for score in geometry.z_score_columns(features))} AS _variances"
        ),
    )
    array_cols = (
        F.expr(
            f"array({', '.join(f'max({name}) FILTER (WHERE cluster_id = {i})' for i in range(k))}) AS {name}"
        )
        for name in ("_sizes", "_means", "_variances")
    )
    return Lookup(clusters_df.groupBy(*keys).agg(*array_cols), keys)


def with_silhouette(
    assigned_df: DataFrame, features: Sequence[str], k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's exact ``silhouette`` score using squared Euclidean distance, without pairwise comparisons.

    The mean squared distance from a point to a cluster's rows equals its squared distance to the cluster mean plus
    the cluster variance, so per-cluster aggregates suffice. Singleton clusters and single-cluster groups score 0.
    """
    dist_exprs = (
        f"{geometry.squared_distance(features, f'get(_means, {i})')} + get(_variances, {i})"
        for i in range(k)
    )
    distances = f"array({', '.join(dist_exprs)})"
    # Exclude the point itself, at distance 0, from the mean intra-cluster distance.
    intra_dist = f"try_divide(get({distances}, cluster_id) * get(_sizes, cluster_id), get(_sizes, cluster_id) - 1)"
    inter_dist = f"least(array_min(slice({distances}, 1, cluster_id)), array_min(slice({distances}, cluster_id + 2, {k})))"
    return (
        _summarize_clusters(assigned_df, features, k, keys)
        .attach(assigned_df)
        .selectExpr(
            *assigned_df.columns, f"{intra_dist} AS _own", f"{inter_dist} AS _other"
        )
        .selectExpr(
            *assigned_df.columns,
            "coalesce(try_divide(_other - _own, greatest(_own, _other)), 0D) AS silhouette",
        )
    )
