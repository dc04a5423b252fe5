"""Queries that cluster ``feature_rows``, a bulk dataset of typed listings."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.clustering import given_centers, kmeans, scaling, selection
from shelfwise.clustering.given_centers import INITIAL_CENTERS, Centers
from shelfwise.functions.geometry import z_score_columns
from shelfwise.functions.segments import (
    DISCOUNT,
    PRICE_RATING,
    RATING_COUNT,
    SegmentRule,
)
from shelfwise.operators import cluster_reports, listings
from shelfwise.operators.caching import cached
from shelfwise.operators.lookup import Lookup, create_local_dataframe
from shelfwise.schema import FEATURES, build_feature_schema, to_feature_dict
from shelfwise.sources.models import publish_statistics
from shelfwise.sources.storage import new_scratch_path
from shelfwise.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def _read_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standardize(_rows(spark, data_dir), FEATURES)


def _assign_clusters(spark: SparkSession, data_dir: str, centers: Centers) -> DataFrame:
    return given_centers.assign(
        _read_standardized_features(spark, data_dir), FEATURES, centers
    )


def _segment_catalog(
    spark: SparkSession, data_dir: str, rule: SegmentRule
) -> DataFrame:
    df = _rows(spark, data_dir).select("row_id", "product_id", *rule.features)
    return kmeans.cluster(df, rule.features, "row_id").withColumn(
        "description", rule.label()
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize complete rows to z-scores, and log the number of incomplete rows."""
    points = _read_standardized_features(spark, data_dir)
    scaling.report_incomplete_rows(_rows(spark, data_dir), points)
    return points.select("row_id", *z_score_columns(FEATURES))


def assign_given_centers(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Assign every complete row to the nearest of the given centers."""
    return _assign_clusters(spark, data_dir, centers).select(
        "row_id", "product_id", "cluster_id", "squared_distance"
    )


def recompute_centers(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Update each center to its cluster's mean, and report the distance moved and the cost before and after."""
    records = (
        {
            "moved": update.distance,
            "cost_before": update.cost,
            "cost_after": update.cost_after,
        }
        | vars(update)
        | to_feature_dict("center", update.center)
        for update in given_centers.update_centers(
            _read_standardized_features(spark, data_dir), FEATURES, centers
        )
    )
    schema = (
        f"cluster_id int, row_count bigint, {build_feature_schema('center')}, "
        "moved double, cost_before double, cost_after double"
    )
    return create_local_dataframe(spark, records, schema)


def kmeans_from_given_centers(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Run reproducible k-means from the given centers, and return the centers and cost of every iteration."""
    with cached(
        _read_standardized_features(spark, data_dir).select(*z_score_columns(FEATURES))
    ) as points:
        records = [
            {"round_no": iteration}
            | vars(update)
            | to_feature_dict("center", update.center)
            for iteration, updates in enumerate(
                given_centers.run_lloyd_iterations(points, FEATURES, centers), start=1
            )
            for update in updates
        ]
    schema = f"round_no int, cluster_id int, row_count bigint, cost double, {build_feature_schema('center')}"
    return create_local_dataframe(spark, records, schema)


def cluster_stats(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Compute cluster sizes and feature means for the given centers, and save them as JSON."""
    statistics = Lookup(
        cluster_reports.statistics(_assign_clusters(spark, data_dir, centers)),
        ["cluster_id"],
    )
    publish_statistics(
        spark, statistics.records(), new_scratch_path(spark, "statistics")
    )
    return statistics.table


def describe_clusters(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Describe each cluster with the segment labels of its centroid."""
    return cluster_reports.describe(_assign_clusters(spark, data_dir, centers))


def cluster_label_agreement(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Cross-tabulate clusters and segments to measure how well the threshold labels describe the clusters."""
    return listings.compute_segment_distribution(
        _assign_clusters(spark, data_dir, centers),
        "cluster_id",
        "row_count",
        "cluster_share",
    )


def cluster_extreme_products(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """List the ten products nearest to and the ten farthest from the center within each cluster."""
    return cluster_reports.extreme_products(_assign_clusters(spark, data_dir, centers))


def cluster_silhouette(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Compute silhouette scores over all rows to measure cluster separation for the given centers."""
    return cluster_reports.silhouettes(
        _assign_clusters(spark, data_dir, centers), len(centers)
    )


def approx_cluster_quantiles(
    spark: SparkSession, data_dir: str, centers: Centers = INITIAL_CENTERS
) -> DataFrame:
    """Profile clusters by approximate quantiles, which are more robust to long tails than means."""
    return cluster_reports.quantiles(_assign_clusters(spark, data_dir, centers))


def cluster_catalog_five_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the whole catalog on all five features."""
    return kmeans.cluster(_rows(spark, data_dir).drop("category"), FEATURES, "row_id")


def cluster_catalog_price_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label the whole catalog by price and rating."""
    return _segment_catalog(spark, data_dir, PRICE_RATING)


def cluster_catalog_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label the whole catalog by rating and number of reviews."""
    return _segment_catalog(spark, data_dir, RATING_COUNT)


def cluster_catalog_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label the whole catalog by discount."""
    return _segment_catalog(spark, data_dir, DISCOUNT)


def cluster_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category with a separate model, so that prices are compared among similar products."""
    clustered = kmeans.cluster(
        _rows(spark, data_dir), FEATURES, "row_id", keys=["category"]
    )
    return clustered.select("row_id", "category", "cluster_id")


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 6 and compare cost and cluster separation."""
    return selection.compare_cluster_counts(
        _read_standardized_features(spark, data_dir), FEATURES, "row_id", range(2, 7)
    )


def fit_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three centers on a uniform sample, and evaluate them on all rows."""
    return selection.fit_sample_and_evaluate(
        _read_standardized_features(spark, data_dir), FEATURES, "row_id"
    )
