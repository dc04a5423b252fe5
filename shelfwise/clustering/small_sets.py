"""Vectorised k-means for many small point sets, each stored in one array cell.

Running a Spark job per set would be dominated by scheduling overhead. Instead, the sets in an Arrow batch are
concatenated and fitted together with numpy. Each set's result is independent of the rest of its batch. The steps match
``kmeans.KMeans``, so a set gets the same clusters as it would as a DataFrame.
"""

import math
import sys
from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import uniform_draw

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence threshold: iteration over the full set stops once no centre moves farther than this.
TOLERANCE = 1e-4

# Sets up to this size are not sampled. After standardisation, the squared norms of a larger set sum to at most
# size * dimensions, so its coreset has at most about CORESET_SIZE * (1 + dimensions) / 2 points.
CORESET_SIZE = 4_096

# Each initialisation runs a few trial iterations; only the one with the lowest cost runs the remainder.
_NUM_INITIALIZATIONS = 4
_TRIAL_ITERATIONS = 3

# Sets are fitted in batches of about this many points so that they stay in the CPU cache.
_RUN_POINTS = 16_384

_ROUNDING_TOLERANCE = 1e-9


class PointSets:
    """Non-empty sets of weighted points: ``coordinates`` has one row per dimension and one column per point."""

    def __init__(self, coordinates: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        self.coordinates = np.ascontiguousarray(coordinates)
        self.weights = weights
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(sizes)), sizes)

    def runs(self) -> Iterator[tuple[np.ndarray, "PointSets"]]:
        """Yield ``(set indices, batch)`` for batches of consecutive sets totalling about ``_RUN_POINTS`` points."""
        for indices in np.split(
            np.arange(len(self.sizes)),
            np.flatnonzero(np.diff(self.starts // _RUN_POINTS)) + 1,
        ):
            start = self.starts[indices[0]]
            point_slice = slice(start, start + self.sizes[indices].sum())
            yield indices, PointSets(
                self.coordinates[:, point_slice],
                self.weights[point_slice],
                self.sizes[indices],
            )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-point values within each set."""
        return np.add.reduceat(values, self.starts, axis=-1)

    def peak(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum per-point value within each set."""
        return np.maximum.reduceat(values, self.starts, axis=-1)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat per-set values for each point of the set."""
        return np.repeat(values, self.sizes, axis=-1)

    def standardized(self) -> "PointSets":
        """Convert coordinates to z-scores within each set. A constant dimension becomes 0."""
        # Max-abs scaling first keeps squares finite and makes a constant dimension exactly 1 or -1.
        scaled = _safe_divide(
            self.coordinates, self.spread(self.peak(np.abs(self.coordinates)))
        )
        centered = scaled - self.spread(self.total(scaled) / self.sizes)
        stddev = np.sqrt(self.total(centered**2) / np.maximum(self.sizes - 1, 1))
        return PointSets(
            _safe_divide(centered, self.spread(stddev)), self.weights, self.sizes
        )

    def nearest(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre and squared distance. ``centers`` has axes (cluster, dimension, set)."""
        labels = np.zeros(len(self.owner), dtype=np.intp)
        min_distances = np.full(len(self.owner), np.inf)
        for cluster, center in enumerate(centers):
            deltas = self.spread(center)
            deltas -= self.coordinates
            distances = np.square(deltas, out=deltas).sum(axis=0)
            np.maximum(labels, cluster * (distances < min_distances), out=labels)
            np.minimum(min_distances, distances, out=min_distances)
        return labels, min_distances

    def cluster_sums(
        self, labels: np.ndarray, values: np.ndarray, clusters: int
    ) -> np.ndarray:
        """Sum per-point values by cluster and set."""
        num_sets = len(self.sizes)
        return np.bincount(
            labels * num_sets + self.owner, values, clusters * num_sets
        ).reshape(clusters, num_sets)

    def best_points(self, scores: np.ndarray) -> np.ndarray:
        """Return the coordinates of the highest-scoring point in each set, taking the first on ties."""
        candidates = np.flatnonzero(scores == self.spread(self.peak(scores)))
        return self.coordinates[:, candidates[np.searchsorted(candidates, self.starts)]]


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(
        dividend,
        divisor,
        out=np.zeros(np.broadcast(dividend, divisor).shape),
        where=divisor != 0,
    )


def _allocate_centers(sets: PointSets, k: np.ndarray) -> np.ndarray:
    return np.full((k.max(), len(sets.coordinates), len(sets.sizes)), np.inf)


def _seed_centers(sets: PointSets, k: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Initialise centres with k-means++. With fewer than ``k`` distinct points, unused centres stay at infinity."""
    centers = _allocate_centers(sets, k)
    index_in_set = np.arange(len(sets.owner)) - sets.spread(sets.starts)
    sampling_weights = sets.weights
    for cluster in range(len(centers)):
        # Taking the argmax of weight / exponential noise samples a point in proportion to its weight.
        noise = np.random.default_rng((*seed, cluster)).exponential(
            size=sets.sizes.max()
        )
        needs_center = (cluster < k) & (sets.peak(sampling_weights) > 0)
        centers[cluster] = np.where(
            needs_center,
            sets.best_points(sampling_weights / noise[index_in_set]),
            np.inf,
        )
        sampling_weights = sets.weights * sets.nearest(centers[: cluster + 1])[1]
    return centers


def _refine_centers(
    sets: PointSets, centers: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centres and each set's cost."""
    in_use = np.isfinite(centers[:, 0])
    labels, distances = sets.nearest(centers)
    cluster_weights = sets.cluster_sums(labels, sets.weights, len(centers))
    weighted_coords = sets.coordinates * sets.weights
    for _ in range(max_iterations):
        sums = np.stack(
            [
                sets.cluster_sums(labels, values, len(centers))
                for values in weighted_coords
            ],
            axis=1,
        )
        centers = np.where(
            cluster_weights[:, None] > 0,
            _safe_divide(sums, cluster_weights[:, None]),
            centers,
        )
        previous_labels = labels
        while True:
            labels, distances = sets.nearest(centers)
            cluster_weights = sets.cluster_sums(labels, sets.weights, len(centers))
            needs_reseed = in_use & (cluster_weights == 0) & (sets.peak(distances) > 0)
            if not needs_reseed.any():
                break
            # Reseed empty clusters at the point farthest from its nearest centre.
            centers = np.where(
                needs_reseed[:, None], sets.best_points(distances), centers
            )
        if np.array_equal(labels, previous_labels):
            break
    return np.where(cluster_weights[:, None] > 0, centers, np.inf), sets.total(
        distances * sets.weights
    )


def _fit_batch(
    sets: PointSets, k: np.ndarray, seed: int, max_iterations: int
) -> np.ndarray:
    trial_iterations = min(_TRIAL_ITERATIONS, max_iterations)
    trials = [
        _refine_centers(sets, _seed_centers(sets, k, (seed, trial)), trial_iterations)
        for trial in range(_NUM_INITIALIZATIONS)
    ]
    best_centers = np.choose(
        np.argmin([cost for _, cost in trials], axis=0),
        [centers for centers, _ in trials],
    )
    return _refine_centers(sets, best_centers, max_iterations - trial_iterations)[0]


def fit_sets(
    sets: PointSets, k: np.ndarray, seed: int, max_iterations: int
) -> np.ndarray:
    """Fit up to ``k`` centres per set and return them in ascending order, with unused centres last."""
    centers = _allocate_centers(sets, k)
    for set_indices, batch in sets.runs():
        batch_centers = _fit_batch(batch, k[set_indices], seed, max_iterations)
        centers[: len(batch_centers), :, set_indices] = batch_centers
    order = np.lexsort(centers.transpose(1, 0, 2)[::-1], axis=0)
    return np.take_along_axis(centers, order[:, None], axis=0)


def _build_coresets(sets: PointSets, draws: np.ndarray, coreset_size: int) -> PointSets:
    """Importance-sample sets larger than ``coreset_size``. ``draws`` has one uniform value per point of those sets."""
    sizes = sets.spread(sets.sizes)
    needs_sampling = sizes > coreset_size
    importance = (1 + np.square(sets.coordinates).sum(axis=0)) / (2 * sizes)
    probabilities = np.where(
        needs_sampling, np.minimum(1, coreset_size * importance), 1
    )
    selected = ~needs_sampling
    selected[needs_sampling] = draws < probabilities[needs_sampling]
    return PointSets(
        sets.coordinates[:, selected],
        1 / probabilities[selected],
        sets.total(selected.astype(np.intp)),
    )


def _assign_labels(points: np.ndarray, centers: list[list[float]]) -> np.ndarray:
    return np.argmin(
        [np.square(points - center).sum(axis=1) for center in centers], axis=0
    )


def _group_points_by_center(
    points: np.ndarray, centers: list[list[float]]
) -> list[tuple[list[float], np.ndarray]]:
    """Return the centre and assigned points of each non-empty cluster in one set."""
    labels = _assign_labels(points, centers)
    return [(centers[label], points[labels == label]) for label in np.unique(labels)]


def _split_widest_cluster(
    points: np.ndarray, centers: list[list[float]]
) -> tuple[list[list[float]], bool]:
    clusters = _group_points_by_center(points, centers)
    splittable = []
    for center, members in clusters:
        min_point, max_point = members[np.lexsort(members.T[::-1])[[0, -1]]].tolist()
        if min_point != max_point:
            splittable.append(
                (np.square(members - center).sum(), center, [min_point, max_point])
            )
    _, widest_center, new_centers = max(splittable, default=(0, None, []))
    return sorted(
        [center for center, _ in clusters if center != widest_center] + new_centers
    ), bool(splittable)


def _run_lloyd_iterations(
    points: np.ndarray, centers: list[list[float]], k: int, max_iterations: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all points of one set."""
    centers_changed = True
    for _ in range(max_iterations):
        if len(centers) < k:
            centers, centers_changed = _split_widest_cluster(points, centers)
        if not centers_changed:
            break
        updates = [
            (old, members.mean(axis=0).tolist())
            for old, members in _group_points_by_center(points, centers)
        ]
        centers, centers_changed = (
            sorted(new for _, new in updates),
            max(starmap(math.dist, updates)) > TOLERANCE,
        )
    return centers


def label_points(
    sets: PointSets,
    draws: np.ndarray,
    k: int,
    seed: int,
    max_iterations: int,
    coreset_size: int = CORESET_SIZE,
) -> np.ndarray:
    """Cluster standardised sets, starting from their coreset centres, and return each point's cluster label."""
    centers = fit_sets(
        _build_coresets(sets, draws, coreset_size),
        np.full(len(sets.sizes), k),
        seed,
        max_iterations,
    )
    labels, _ = sets.nearest(centers)
    # In nearly all small sets the initial centres already equal the cluster means, so no more iterations are needed.
    residuals = sets.coordinates - centers[labels, :, sets.owner].T
    drift = sum(
        np.abs(sets.cluster_sums(labels, residual, k)) for residual in residuals
    ).max(axis=0)
    for set_index in np.flatnonzero(
        (drift > _ROUNDING_TOLERANCE) | (sets.sizes > coreset_size)
    ):
        point_slice = slice(
            sets.starts[set_index], sets.starts[set_index] + sets.sizes[set_index]
        )
        points = sets.coordinates[:, point_slice].T
        init_centers = centers[:, :, set_index]
        labels[point_slice] = _assign_labels(
            points,
            _run_lloyd_iterations(
                points,
                init_centers[np.isfinite(init_centers[:, 0])].tolist(),
                k,
                max_iterations,
            ),
        )
    return labels


def _to_matrix(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(sets).to_numpy().astype(np.intp)
    return (
        sets.flatten()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(sizes.sum(), -1)
        .T,
        sizes,
    )


def cluster_ids(
    points: Column,
    k: int,
    seed: int,
    max_iterations: int,
    coreset_size: int = CORESET_SIZE,
) -> Column:
    """Standardise and cluster the ``array<array<double>>`` of each row; null for a null or empty array."""

    @F.arrow_udf("array<int>")
    def assign_clusters(batch: pa.Array, draws: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        labels = np.zeros(0, dtype=np.int32)
        if lengths.any():
            coordinates, sizes = _to_matrix(batch.filter(lengths > 0))
            sets = PointSets(coordinates, np.ones(sizes.sum()), sizes).standardized()
            labels = label_points(
                sets, draws.flatten().to_numpy(), k, seed, max_iterations, coreset_size
            )
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(labels, pa.int32()), mask=pa.array(lengths == 0)
        )

    draws = F.transform(points, lambda _, index: uniform_draw(index + 1, seed))
    return assign_clusters(points, F.when(F.size(points) > coreset_size, draws))


def fit_weighted_centers(
    weighted_points: Column, k: Column, seed: int, max_iterations: int
) -> Column:
    """Fit centres to each row's non-empty array of points, where each point is ``[weight, coordinates...]``."""

    @F.arrow_udf("array<array<double>>")
    def fit_centers(batch: pa.Array, k_per_set: pa.Array) -> pa.Array:
        values, sizes = _to_matrix(batch)
        centers = fit_sets(
            PointSets(values[1:], values[0], sizes),
            k_per_set.to_numpy(),
            seed,
            max_iterations,
        )
        centers_per_set = [
            fitted[np.isfinite(fitted[:, 0])].tolist()
            for fitted in centers.transpose(2, 0, 1)
        ]
        return pa.array(centers_per_set, pa.list_(pa.list_(pa.float64())))

    return fit_centers(weighted_points, k)
