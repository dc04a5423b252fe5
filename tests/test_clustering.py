"""Tests k-means against a brute-force reference on typical data and degenerate distributions."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.clustering import given_centers, kmeans, scaling, small_sets
from shelfwise.clustering.given_centers import INITIAL_CENTERS
from shelfwise.functions import geometry
from shelfwise.functions.segments import DISCOUNT, PRICE_RATING, RATING_COUNT
from shelfwise.operators import lookup
from shelfwise.queries import catalog
from shelfwise.queries.common_sql import LABELS
from shelfwise.schema import FEATURES, MissingColumnsError
from shelfwise.sources.tables import read_table
from tests import brute_force
from tests.brute_force import (
    assert_good_clustering,
    group_by,
    to_feature_matrix,
    nearest,
    scores,
)
from tests.compare import assert_same_rows, query_duckdb, rows_of


def read_complete_rows(data_dir, features=FEATURES, columns="*"):
    finite_predicate = " AND ".join(f"isfinite({name})" for name in features)
    return query_duckdb(
        data_dir,
        f"SELECT {columns} FROM (SELECT *, {LABELS} FROM feature_rows) WHERE {finite_predicate}",
    )


def pop_cluster_ids(rows):
    return [row.pop("cluster_id") for row in rows]


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (catalog.cluster_catalog_five_features, None),
        (catalog.cluster_catalog_price_rating, PRICE_RATING),
        (catalog.cluster_catalog_rating_count, RATING_COUNT),
        (catalog.cluster_catalog_discount, DISCOUNT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_clusters_all_complete_catalog_rows(spark, data_dir, query, rule):
    features = rule.features if rule else FEATURES
    rows = rows_of(query(spark, data_dir))
    assert_good_clustering(
        scores(to_feature_matrix(rows, features)), pop_cluster_ids(rows)
    )
    columns = ", ".join(
        [
            "row_id",
            "product_id",
            *features,
            *([f"{rule.label_column} AS description"] if rule else []),
        ]
    )
    assert_same_rows(rows, read_complete_rows(data_dir, features, columns))


def check_category_clusters(spark, data_dir):
    actual = {
        row["row_id"]: row
        for row in rows_of(catalog.cluster_per_category(spark, data_dir))
    }
    expected = read_complete_rows(data_dir)
    assert {key: row["category"] for key, row in actual.items()} == {
        row["row_id"]: row["category"] for row in expected
    }
    for rows in group_by(expected, "category").values():
        assert_good_clustering(
            scores(to_feature_matrix(rows)),
            [actual[row["row_id"]]["cluster_id"] for row in rows],
        )


def test_fits_one_model_per_category(spark, data_dir):
    check_category_clusters(spark, data_dir)


def test_clusters_categories_exceeding_broadcast_and_coreset_limits(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(kmeans, "CORESET_SIZE", 30)
    check_category_clusters(spark, awkward_dir)


def make_edge_case_datasets():
    rng = np.random.default_rng(5)
    duplicate_points = np.repeat([[1.0, 1.0], [9.0, 2.0]], 60_000, axis=0)
    return {
        "one far outlier": np.vstack([rng.normal(size=(50_000, 2)), [[1e7, 1e7]]]),
        "a third point that sampling misses": np.vstack(
            [duplicate_points, [[1.001, 1.0]]]
        ),
        "two distinct points": duplicate_points,
        "one distinct point": np.full((20_000, 2), 0.1),
        "a constant feature": np.column_stack(
            [rng.lognormal(size=30_000), np.full(30_000, 0.7)]
        ),
        "no structure": rng.uniform(size=(30_000, 2)),
        "a third are copies": np.vstack(
            [rng.normal(size=(20_000, 2)), np.full((10_000, 2), 0.5)]
        ),
        "one row": np.array([[3.0, 4.0]]),
    }


def test_grouped_fit_handles_edge_case_datasets(spark):
    frames = (
        pd.DataFrame(points, columns=["x", "y"]).assign(shape=name)
        for name, points in make_edge_case_datasets().items()
    )
    points_pdf = pd.concat(frames)
    df = spark.createDataFrame(points_pdf.assign(id=range(len(points_pdf))))
    clustered_pdf = (
        kmeans.cluster(df, ["x", "y"], "id", keys=["shape"]).toArrow().to_pandas()
    )
    assert len(clustered_pdf) == len(points_pdf)
    for _, group in clustered_pdf.groupby("shape"):
        assert_good_clustering(
            scores(group[["x", "y"]].to_numpy()), group["cluster_id"]
        )


def check_convergence(df, features, keys, monkeypatch):
    """Assert that each center is the mean of its rows, skipping groups that did not converge by the last iteration."""
    iterations = []
    move_centers = kmeans.KMeans._move_centers
    monkeypatch.setattr(
        kmeans.KMeans,
        "_move_centers",
        lambda *args: iterations.append(1) or move_centers(*args),
    )
    scaled_df = scaling.standardize(df, features, keys)
    estimator = kmeans.KMeans(features, "row_id", keys)
    models = estimator.fit(scaled_df)
    assert len(iterations) == kmeans.MAX_ITERATIONS or not models.any("moving")
    converged_df = kmeans.with_nearest_center(
        models.attach(scaled_df, only="NOT moving"), features, 3
    )
    means = (
        converged_df.groupBy(*keys, F.expr("centers[cluster_id]"))
        .agg(F.expr(geometry.mean_point(features)))
        .collect()
    )
    assert means and all(math.dist(center, mean) < 1e-3 for *_, center, mean in means)


@pytest.mark.parametrize("features", [FEATURES, DISCOUNT.features], ids=len)
def test_catalog_fit_converges_on_all_rows(spark, large_dir, features, monkeypatch):
    check_convergence(
        read_table(spark, large_dir, "feature_rows"), features, [], monkeypatch
    )


def test_groups_at_and_above_coreset_size_converge(spark, monkeypatch):
    points = pd.DataFrame(
        np.random.default_rng(6).lognormal(size=(kmeans.CORESET_SIZE + 1, 2)),
        columns=["x", "y"],
    )
    groups = pd.concat(
        points[:size].assign(size=size) for size in (len(points) - 1, len(points))
    )
    check_convergence(
        spark.createDataFrame(groups.reset_index(names="row_id")),
        ["x", "y"],
        ["size"],
        monkeypatch,
    )


def test_array_column_clustering_matches_row_clustering(spark):
    rng = np.random.default_rng(8)
    point_sets = [
        points[:: 1 + len(points) // 9_000]
        for points in make_edge_case_datasets().values()
    ]
    point_sets += [
        rng.lognormal(size=(size, 2)) for size in (2, 5, 200, 200, 4_096, 4_097)
    ]
    point_sets.append(
        np.vstack([np.repeat([[1.0, 1.0], [9.0, 2.0]], 30_000, axis=0), [[1.001, 1.0]]])
    )
    records = (
        {"shape": index, "points": points.tolist()}
        for index, points in enumerate(point_sets)
    )
    arrays_df = lookup.create_local_dataframe(
        spark, records, "shape int, points array<array<double>>"
    )
    exploded_df = arrays_df.select("shape", F.posexplode("points")).selectExpr(
        "shape", "pos + 1 AS id", "col[0] x", "col[1] y"
    )
    row_labels = (
        kmeans.cluster(exploded_df, ["x", "y"], "id", ["shape"])
        .orderBy("shape", "id")
        .toArrow()["cluster_id"]
    )
    array_labels = (
        arrays_df.orderBy("shape").select(kmeans.cluster_ids(F.col("points"))).collect()
    )
    assert row_labels.to_pylist() == [
        label for (labels,) in array_labels for label in labels
    ]


def test_z_scores_are_scale_invariant(spark):
    values = np.array([-17.0, -16.0, -15.0, 0.0, 3.0, 17.0])
    scales = {"a": 1, "b": 1e160, "c": 1e-170, "d": 1e307}
    df = spark.createDataFrame(
        pd.DataFrame({name: values * scale for name, scale in scales.items()})
    )
    actual = to_feature_matrix(
        rows_of(scaling.standardize(df, list(scales)).orderBy("a")),
        list(scales),
        prefix="z_",
    )
    np.testing.assert_allclose(actual, np.tile(scores(values[:, None]), len(scales)))


def test_extreme_outlier_does_not_collapse_clusters(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "feature_rows")
    outlier_df = df.withColumn(
        "actual_price", F.expr("IF(row_id = -39, 1e200D, actual_price)")
    )
    assert (
        kmeans.cluster(outlier_df, FEATURES, "row_id")
        .select("cluster_id")
        .distinct()
        .count()
        == 3
    )


def test_fit_is_independent_of_partitioning(spark, shop_dir):
    df = read_table(spark, shop_dir, "feature_rows")
    single_partition_df, multi_partition_df = (
        kmeans.cluster(df.repartition(n), FEATURES, "row_id") for n in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_supports_group_keys_of_any_type(spark):
    df = spark.range(40).selectExpr(
        "id", "date_add(date'2025-03-03', int(id % 2)) AS day", "double(id) AS x"
    )
    for group in group_by(
        rows_of(kmeans.cluster(df, ["x"], "id", keys=["day"])), "day"
    ).values():
        assert_good_clustering(
            scores(to_feature_matrix(group, ["x"])), pop_cluster_ids(group)
        )


def test_incomplete_rows_are_counted(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "feature_rows")
    for input_df, expected_count in [(df, 20), (df.where("isnan(rating)"), 1)]:
        assert (
            scaling.report_incomplete_rows(
                input_df, scaling.standardize(input_df, FEATURES)
            )
            == expected_count
        )


def test_rejects_missing_feature_columns_and_wrong_center_dimensions(
    spark, awkward_dir
):
    df = read_table(spark, awkward_dir, "feature_rows")
    with pytest.raises(MissingColumnsError, match="weight, colour"):
        kmeans.cluster(df, ["weight", "rating", "colour"], "row_id")
    with pytest.raises(ValueError, match="5 coordinates"):
        given_centers.assign(df, FEATURES, [(0.0, 1.0)])


def test_ties_use_lowest_center_index_and_empty_clusters_keep_their_center(spark):
    points_df = spark.createDataFrame([(0.0,), (2.0,)], "z_x double")
    updates = given_centers.update_centers(points_df, ["x"], [(1.0,), (-1.0,), (3.0,)])
    assert [(update.row_count, update.center, update.cost) for update in updates] == [
        (2, (1,), 2),
        (0, (-1,), 0),
        (0, (3,), 0),
    ]


def test_lloyd_iterations_from_given_centers_match_brute_force(spark, data_dir):
    iterations = brute_force.iterate_lloyd(
        scores(to_feature_matrix(read_complete_rows(data_dir))), INITIAL_CENTERS
    )
    expected = [
        {
            "round_no": iteration,
            "cluster_id": cluster_id,
            "row_count": int((labels == cluster_id).sum()),
        }
        | {"cost": distances[labels == cluster_id].sum()}
        | {f"center_{name}": value for name, value in zip(FEATURES, center)}
        for iteration, (labels, distances, centers) in enumerate(iterations, start=1)
        for cluster_id, center in enumerate(centers)
    ]
    assert_same_rows(catalog.kmeans_from_given_centers(spark, data_dir), expected)


@pytest.mark.parametrize(
    "centers",
    [INITIAL_CENTERS, [(0,) * 5], [(99,) * 5, *INITIAL_CENTERS]],
    ids=["three", "one", "one empty"],
)
def test_silhouette_matches_pairwise_computation(spark, awkward_dir, centers):
    points = scores(to_feature_matrix(read_complete_rows(awkward_dir)))
    labels, _ = nearest(points, centers)
    silhouettes = brute_force.silhouettes(points, labels)
    expected = [
        {
            "cluster_id": int(cluster_id),
            "row_count": int((labels == cluster_id).sum()),
            "silhouette": silhouettes[labels == cluster_id].mean(),
            "overall_silhouette": silhouettes.mean(),
        }
        for cluster_id in set(labels)
    ]
    assert_same_rows(catalog.cluster_silhouette(spark, awkward_dir, centers), expected)


def check_cluster_metrics(clusters, points):
    clusters.sort(key=lambda cluster: cluster["cluster_id"])
    labels, distances = nearest(points, to_feature_matrix(clusters, prefix="center_"))
    assert [cluster["row_count"] for cluster in clusters] == np.bincount(
        labels
    ).tolist()
    np.testing.assert_allclose(
        [cluster["cost"] for cluster in clusters],
        np.bincount(labels, distances),
        atol=1e-9,
    )
    return labels


def test_cluster_counts_are_compared_by_cost_and_silhouette(spark, data_dir):
    points = scores(to_feature_matrix(read_complete_rows(data_dir)))
    clusters_by_k = group_by(
        rows_of(catalog.choose_cluster_count(spark, data_dir)), "k"
    )
    silhouette_by_k = {}
    assert sorted(clusters_by_k) == [2, 3, 4, 5, 6]
    for k, clusters in sorted(clusters_by_k.items()):
        labels = check_cluster_metrics(clusters, points)
        assert_good_clustering(points, labels, k)
        silhouette_by_k[k] = brute_force.silhouettes(points, labels).mean()
    for k, clusters in clusters_by_k.items():
        expected = (
            len(points),
            pytest.approx(silhouette_by_k[k]),
            k == max(silhouette_by_k, key=silhouette_by_k.get),
        )
        assert all(
            (row["training_rows"], row["silhouette"], row["is_best"]) == expected
            for row in clusters
        )


@pytest.mark.parametrize("data_dir", ["awkward_dir", "large_dir"], indirect=True)
def test_fit_on_sample_is_evaluated_on_all_rows(spark, data_dir):
    points = scores(
        to_feature_matrix(read_complete_rows(data_dir, columns=", ".join(FEATURES)))
    )
    clusters = rows_of(catalog.fit_on_sample(spark, data_dir))
    assert {cluster["total_rows"] for cluster in clusters} == {len(points)}
    assert_good_clustering(points, check_cluster_metrics(clusters, points))


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "shop_dir", "large_dir"], indirect=True
)
def test_cluster_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = to_feature_matrix(read_complete_rows(data_dir))
    labels, _ = nearest(scores(values), INITIAL_CENTERS)
    actual = rows_of(catalog.approx_cluster_quantiles(spark, data_dir))
    assert len(actual) == len(set(labels)) * len(FEATURES)
    for row in actual:
        column = values[labels == row["cluster_id"], FEATURES.index(row["feature"])]
        size = len(column)
        rank_tolerance = len(column) / 1000 + 1
        assert row["row_count"] == size
        for quantile, value in (
            (0.05, row["p05"]),
            (0.5, row["p50"]),
            (0.95, row["p95"]),
        ):
            assert value in column
            assert (
                (column < value).sum() - rank_tolerance
                <= quantile * size
                <= (column <= value).sum() + rank_tolerance
            )


def cluster_point_sets(point_sets):
    sizes = np.array([len(points) for points in point_sets])
    scaled_sets = small_sets.PointSets(
        np.vstack(point_sets).T.astype(float), np.ones(sizes.sum()), sizes
    ).standardized()
    return np.split(
        small_sets.label_points(scaled_sets, np.zeros(0), 3, 42, 20),
        np.cumsum(sizes)[:-1],
    )


coordinates = st.integers(0, 3) | st.integers(-(10**6), 10**6)


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=25),
        min_size=1,
        max_size=6,
    )
)
def test_small_sets_are_clustered_well_and_independently(point_sets):
    for points, labels in zip(point_sets, cluster_point_sets(point_sets)):
        assert_good_clustering(scores(np.array(points, dtype=float)), labels)
        assert labels.tolist() == cluster_point_sets([points])[0].tolist()


def test_small_set_labels_are_independent_of_batch_size(monkeypatch):
    rng = np.random.default_rng(3)
    point_sets = [
        rng.lognormal(size=(size, 2)) for size in (1, 300, 2, 7, 40, 1_000, 3)
    ]
    single_batch_labels = [labels.tolist() for labels in cluster_point_sets(point_sets)]
    monkeypatch.setattr(small_sets, "_RUN_POINTS", 50)
    assert [
        labels.tolist() for labels in cluster_point_sets(point_sets)
    ] == single_batch_labels


def test_small_sets_handle_extreme_values_and_null_or_empty_input(spark):
    point_sets = [None, [], [[1e308], [-1e308], [0.0], [1e308]], [[5e-324], [0.0]]]
    df = spark.createDataFrame(
        [(points,) for points in point_sets], "points array<array<double>>"
    ).coalesce(1)
    actual = df.select(small_sets.cluster_ids(F.col("points"), 3, 42, 20)).collect()
    assert [row[0] for row in actual] == [None, None, [2, 0, 1, 2], [1, 0]]
