"""Cluster assignment, center updates and Lloyd's algorithm for caller-supplied centers."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.clustering.kmeans import MAX_ITERATIONS, with_nearest_center
from shelfwise.clustering.small_sets import TOLERANCE
from shelfwise.functions.columns import array_literal
from shelfwise.functions.geometry import mean_point, z_score_columns

Centers = Sequence[Sequence[float]]

# Three listing profiles as z-scores in feature order: heavily reviewed, discounted and low-rated, and expensive.
INITIAL_CENTERS: Centers = (
    (0.0, 0.0, 0.0, 0.0, 1.0),
    (0.0, 0.0, 1.0, -2.0, 0.0),
    (3.0, 3.0, -1.0, 0.0, 0.0),
)


@dataclass(frozen=True)
class CenterUpdate:
    """The result of one iteration for one center. ``cost`` is measured against the center before the update."""

    cluster_id: int
    row_count: int
    cost: float
    center: tuple[float, ...]
    distance: float

    @property
    def cost_after(self) -> float:
        """The cost of the same rows against their mean: ``cost`` minus the squared center shift for each row."""
        return max(0.0, self.cost - self.row_count * self.distance**2)


def assign(points: DataFrame, features: Sequence[str], centers: Centers) -> DataFrame:
    """Add ``centers`` and the nearest center's ``cluster_id`` and ``squared_distance`` to standardized points."""
    if not centers or any(len(center) != len(features) for center in centers):
        raise ValueError(
            f"expected one or more centres with {len(features)} coordinates each"
        )
    # Wrap the centers in a condition to prevent constant folding. Plain literals would be inlined into the
    # generated code, forcing a recompile on every iteration.
    centers_col = F.when(
        ~F.isnan(z_score_columns(features)[0]),
        array_literal(centers, "array<array<double>>"),
    )
    return with_nearest_center(
        points.withColumn("centers", centers_col), features, len(centers)
    )


def update_centers(
    points: DataFrame, features: Sequence[str], centers: Centers
) -> list[CenterUpdate]:
    """Recompute each center as the mean of its assigned rows in one scan. Empty clusters keep their center."""
    stats_col = F.expr(
        f"struct(count(*), sum(squared_distance), {mean_point(features)})"
    )
    stats_by_cluster = dict(
        assign(points, features, centers).groupBy("cluster_id").agg(stats_col).collect()
    )
    updates = []
    for cluster_id, old_center in enumerate(centers):
        row_count, cost, new_center = stats_by_cluster.get(
            cluster_id, (0, 0.0, old_center)
        )
        updates.append(
            CenterUpdate(
                cluster_id,
                row_count,
                cost,
                tuple(new_center),
                math.dist(old_center, new_center),
            )
        )
    return updates


def run_lloyd_iterations(
    points: DataFrame,
    features: Sequence[str],
    centers: Centers,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> Iterator[list[CenterUpdate]]:
    """Run Lloyd's algorithm from the given centers. Each iteration scans ``points``, so callers should cache it."""
    for _ in range(max_iterations):
        updates = update_centers(points, features, centers)
        yield updates
        if all(update.distance <= tolerance for update in updates):
            return
        centers = [update.center for update in updates]
