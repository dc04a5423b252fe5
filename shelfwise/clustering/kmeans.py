"""Distributed k-means that fits one model per group, sharing each scan across all groups.

Spark ML fits one model at a time and its result depends on the input partitioning. Snapshots, categories and
candidate cluster counts each require many models, and the results should be reproducible.

Centers are initialized from a lightweight coreset of each group (Bachem, Lucic and Krause, KDD 2018): a weighted
sample of bounded size that favors outliers. Lloyd's algorithm then runs over all rows, regardless of group size,
until no center moves farther than ``TOLERANCE``. Only coresets and partial sums are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering import small_sets
from shelfwise.clustering.scaling import standardize
from shelfwise.clustering.small_sets import CORESET_SIZE, TOLERANCE
from shelfwise.functions import geometry
from shelfwise.functions.columns import uniform_draw
from shelfwise.operators.caching import cached
from shelfwise.operators.lookup import Lookup

CLUSTER_COUNT = 3
SEED = 42
MAX_ITERATIONS = 20


def with_nearest_center(
    points: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` for each row's nearest center, breaking ties by lowest id.

    ``points`` must have a ``centers`` array column with at most ``k`` centers.
    """
    # Both columns reference the array, so subexpression elimination computes it once in a separate generated
    # method. This keeps the stage's main method small enough for the JVM to compile.
    distances = f"array({', '.join(geometry.squared_distance(features, f'get(centers, {i})') for i in range(k))})"
    return points.selectExpr(
        "*",
        f"int(array_position({distances}, array_min({distances})) - 1) AS cluster_id",
        f"array_min({distances}) AS squared_distance",
    )


class KMeans:
    """K-means estimator for standardized points, as returned by ``scaling.standardize``.

    ``id_column`` must be unique within each group. It determines the coreset, so the same rows and seed produce the
    same model regardless of partitioning. Each group gets ``min(k, distinct points)`` centers, numbered in
    ascending order. If ``k_column`` names one of the ``keys``, it sets each group's cluster count, up to ``k``.

    During fitting, each group has a state row with ``group_rows``, ``centers`` and two flags: ``moving`` is true until
    it converges, and ``too_few`` is true while it lacks centers and may have enough distinct points to add more.
    """

    def __init__(
        self,
        features: Sequence[str],
        id_column: str,
        keys: Sequence[str] = (),
        k: int = CLUSTER_COUNT,
        seed: int = SEED,
        max_iterations: int = MAX_ITERATIONS,
        k_column: str | None = None,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.features = tuple(features)
        self.id_column = id_column
        self.keys = tuple(keys)
        self.k = k
        self.seed = seed
        self.max_iterations = max_iterations
        self._wanted = k_column or str(k)
        self._scores = geometry.z_score_columns(features)

    def fit(self, points: DataFrame, many_groups: bool = False) -> Lookup:
        """Fit ``centers`` for each non-empty group. Set ``many_groups`` if the result may be too large to broadcast."""
        with cached(
            points.select(*self.keys, self.id_column, "training_rows", *self._scores)
        ) as training_df:
            models = Lookup(
                self._fit_coresets(training_df), self.keys, "group_rows", many_groups
            )
            for _ in range(self.max_iterations):
                if models.any("too_few"):
                    models = self._step(
                        self._split_widest_cluster, training_df, models, "too_few"
                    )
                if not models.any("moving"):
                    break
                models = self._step(self._move_centers, training_df, models, "moving")
        return models

    def assign(self, points: DataFrame, models: Lookup) -> DataFrame:
        """Add the group's ``centers`` and the nearest one's ``cluster_id`` and ``squared_distance`` to each point."""
        return self._nearest(points, models).drop("group_rows", "moving", "too_few")

    def _step(
        self,
        step_fn: Callable[[DataFrame], DataFrame],
        points: DataFrame,
        models: Lookup,
        flag: str,
    ) -> Lookup:
        """Update the models of the flagged groups with one scan over their points."""
        updated_df = step_fn(self._nearest(points, models, flag)).unionByName(
            models.table.filter(f"NOT {flag}")
        )
        return Lookup(
            updated_df, self.keys, "group_rows", may_be_large=not models.is_small
        )

    def _nearest(
        self, points: DataFrame, models: Lookup, only: str | None = None
    ) -> DataFrame:
        return with_nearest_center(models.attach(points, only), self.features, self.k)

    def _fit_coresets(self, points: DataFrame) -> DataFrame:
        """Fit initial centers on each group's coreset, which matches the ``small_sets`` sample for the same ids."""
        importance = f"nanvl((1 + {geometry.squared_norm(self.features)}) / (2 * training_rows), 0D)"
        sample_prob = f"IF(training_rows <= {CORESET_SIZE}, 1D, least(1D, {CORESET_SIZE} * {importance}))"
        point = (
            f"array(1 / _chance, {', '.join(f'nanvl({z}, 0D)' for z in self._scores)})"
        )
        coresets_df = (
            points.withColumn("_chance", F.expr(sample_prob))
            .filter(uniform_draw(self.id_column, self.seed) < F.col("_chance"))
            .groupBy(*self.keys)
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct({self.id_column}, {point} AS point))).point AS coreset"
                ),
                F.expr("max(training_rows) AS group_rows"),
            )
            .filter("group_rows > 0")
        )
        centers = small_sets.fit_weighted_centers(
            F.col("coreset"), F.expr(self._wanted), self.seed, self.max_iterations
        )
        return coresets_df.select(
            *self.keys, "group_rows", centers.alias("centers")
        ).selectExpr(
            "*", "true AS moving", f"size(centers) < {self._wanted} AS too_few"
        )

    def _move_centers(self, assigned_df: DataFrame) -> DataFrame:
        """Run one Lloyd iteration: recompute each center as the mean of its rows. Empty clusters are dropped."""
        # Add the old coordinates to the grouping key to retain them while still using a hash aggregate.
        old_coords = {
            f"old_{score}": F.expr(f"centers[cluster_id][{index}]")
            for index, score in enumerate(self._scores)
        }
        by_cluster = assigned_df.withColumns(old_coords).groupBy(
            *self.keys, "cluster_id", *old_coords
        )
        clusters_df = by_cluster.agg(
            F.expr(f"{geometry.mean_point(self.features)} AS center"),
            F.expr("count(*) AS row_count"),
            F.expr(
                f"sqrt({' + '.join(f'pow(avg({score}) - old_{score}, 2D)' for score in self._scores)}) AS shift"
            ),
        )
        groups_df = clusters_df.groupBy(*self.keys).agg(
            F.expr("sum(row_count) AS group_rows"),
            F.expr("sort_array(collect_list(center)) AS centers"),
            F.expr(f"max(shift) > {TOLERANCE}D AS moving"),
            F.expr(f"count(*) < {self._wanted} AS too_few"),
        )
        return groups_df.filter("group_rows > 0")

    def _split_widest_cluster(self, assigned_df: DataFrame) -> DataFrame:
        """Split each group's highest-cost splittable cluster, adding a center for points the coreset missed."""
        point = f"array({', '.join(self._scores)})"
        clusters_df = assigned_df.groupBy(*self.keys, "cluster_id").agg(
            F.expr(f"min({point}) AS lowest"),
            F.expr(f"max({point}) AS highest"),
            F.expr("min(centers[cluster_id]) AS center"),
            F.expr("sum(squared_distance) AS cost"),
            F.expr("count(*) AS row_count"),
        )
        groups_df = clusters_df.groupBy(*self.keys).agg(
            F.expr("sum(row_count) AS group_rows"),
            F.expr("collect_list(center) AS centers"),
            F.expr(
                "max(IF(lowest != highest, struct(cost, center, lowest, highest), NULL)) AS widest"
            ),
        )
        split_centers = "concat(array_remove(centers, widest.center), array(widest.lowest, widest.highest))"
        return groups_df.selectExpr(
            *self.keys,
            "group_rows",
            f"sort_array(IF(widest IS NULL, centers, {split_centers})) AS centers",
            "widest IS NOT NULL AS moving",
            "false AS too_few",
        )


def cluster(
    rows: DataFrame,
    features: Sequence[str],
    id_column: str,
    keys: Sequence[str] = (),
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Standardize the complete rows, fit k-means per group of ``keys`` and add a ``cluster_id`` column."""
    points = standardize(rows, features, keys)
    estimator = KMeans(features, id_column, keys, k, seed)
    return estimator.assign(
        points, estimator.fit(points, many_groups=bool(keys))
    ).select(*rows.columns, "cluster_id")


def cluster_ids(points: Column, k: int = CLUSTER_COUNT, seed: int = SEED) -> Column:
    """What ``cluster`` gives rows with the int ids 1, 2, ..., for points that one ``array<array<double>>`` holds."""
    return small_sets.cluster_ids(points, k, seed, MAX_ITERATIONS, CORESET_SIZE)
