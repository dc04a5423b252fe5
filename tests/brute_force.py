"""Brute-force reference implementations of the library's computations, in plain Python and NumPy."""

import json
from collections import defaultdict

import numpy as np

from shelfwise.schema import FEATURES, SOURCE_COLUMNS


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def parse_strict_json(text):
    """Parse JSON, rejecting the NaN and Infinity literals that ``json.loads`` accepts by default."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def parse_csv_records(text):
    """Parse RFC 4180 text character by character and yield its records. Raise ``ValueError`` on malformed quoting."""
    text = (text or "").removeprefix("\ufeff")
    record = []
    field = []
    state = "start"
    position = 0
    while position <= len(text):
        char = (
            "\r\n"
            if text.startswith("\r\n", position)
            else text[position : position + 1]
        )
        position += len(char) or 1
        if state == "quoted":
            if not char:
                raise ValueError("cut off inside quotes")
            state = "closed" if char == '"' else state
            field += [char] * (char != '"')
        elif char == ",":
            record = [*record, "".join(field)]
            field = []
            state = "start"
        elif char in ("\n", "\r\n", ""):
            if record or state != "start":
                yield [*record, "".join(field)]
            record, field, state = [], [], "start"
        elif char == '"' and state != "plain":
            field += [char] * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            raise ValueError("misplaced quote")
        else:
            field.append(char)
            state = "plain"


def parse_upload_records(text):
    """Return an upload's valid records with their ``record_no``, or ``None`` if the file cannot be loaded."""
    try:
        header, *records = parse_csv_records(text)
        column_indices = {name: header.index(name) for name in SOURCE_COLUMNS}
    except ValueError:
        return None
    return [
        {"record_no": record_no}
        | {
            name: "".join(fields[i : i + 1]) or None
            for name, i in column_indices.items()
        }
        for record_no, fields in enumerate(records, start=1)
        if len(fields) <= len(header)
    ]


def get_latest_upload_records(uploads):
    """Return the records of the latest loadable upload for each file name."""
    latest_by_file = {}
    for upload in sorted(uploads, key=lambda upload: upload["file_id"]):
        if (records := parse_upload_records(upload["csv_text"])) is not None:
            file_metadata = {
                "file_id": upload["file_id"],
                "file_name": upload["file_name"],
            }
            latest_by_file[upload["file_name"]] = [
                file_metadata | record for record in records
            ]
    return [record for records in latest_by_file.values() for record in records]


def to_feature_matrix(rows, features=FEATURES, prefix=""):
    return np.array(
        [[row[prefix + name] for name in features] for row in rows], dtype=float
    ).reshape(-1, len(features))


def scaling(points):
    """Mean and sample deviation, which is 0 for a constant feature."""
    is_constant = np.ptp(points, axis=0) == 0
    return points.mean(axis=0), np.where(
        is_constant, 0, points.std(axis=0, ddof=min(1, len(points) - 1))
    )


def scores(points, like=None):
    """Return the z-scores of ``points``, using the mean and standard deviation of ``like`` if provided."""
    mean, stddev = scaling(points if like is None else like)
    return np.divide(points - mean, stddev, out=np.zeros_like(points), where=stddev > 0)


def nearest(points, centers):
    """Return the index of each point's nearest center and the squared distance to it."""
    distances = ((points[:, None] - np.asarray(centers)[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def iterate_lloyd(points, centers):
    """Run Lloyd's algorithm from ``centers``, yielding labels, squared distances and updated centers per iteration."""
    centers = np.array(centers, dtype=float)
    for _ in range(20):
        labels, distances = nearest(points, centers)
        new_centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else center
                for i, center in enumerate(centers)
            ]
        )
        yield labels, distances, new_centers
        if np.linalg.norm(new_centers - centers, axis=1).max() <= 1e-4:
            return
        centers = new_centers


def silhouettes(points, labels):
    """Compute each point's silhouette coefficient from all pairwise squared Euclidean distances."""
    sizes, result = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(
            labels, sum((axis - value) ** 2 for axis, value in zip(points.T, point))
        )
        inter_dists = [
            distance_sums[i] / sizes[i] for i in np.flatnonzero(sizes) if i != label
        ]
        intra_dist = distance_sums[label] / max(sizes[label] - 1, 1)
        result.append(
            (min(inter_dists) - intra_dist) / max(min(inter_dists), intra_dist)
            if inter_dists and sizes[label] > 1
            else 0.0
        )
    return np.array(result)


def assert_good_clustering(points, labels, k=3):
    """Assert that ``labels`` are a converged k-means fit explaining at least 10% of the standardized points' variance."""
    labels = np.asarray(labels)
    n_distinct = len(np.unique(points, axis=0))
    assert sorted(set(labels)) == list(range(min(k, n_distinct)))
    assert (
        len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
    ), "equal points were separated"
    centers = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    cost = ((points - centers[labels]) ** 2).sum()
    assert cost <= 0.9 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-9
    assert nearest(points, centers)[1].sum() >= 0.99 * cost - 1e-9


def assert_cluster_stats_match(clusters, training_rows):
    """Assert that the reported centers fit well and each cluster's count and averages match its assigned rows."""
    clusters = sorted(clusters, key=lambda cluster: cluster["cluster_id"])
    values = to_feature_matrix(training_rows)
    labels, _ = nearest(scores(values), to_feature_matrix(clusters, prefix="center_"))
    assert_good_clustering(scores(values), labels)
    assert [cluster["cluster_id"] for cluster in clusters] == list(
        range(labels.max() + 1)
    )
    assert [cluster["row_count"] for cluster in clusters] == np.bincount(
        labels
    ).tolist()
    for cluster in clusters:
        assert cluster["training_rows"] == len(values)
        if "avg_rating" in cluster:
            cluster_values = values[labels == cluster["cluster_id"]]
            np.testing.assert_allclose(
                to_feature_matrix([cluster], prefix="avg_")[0],
                cluster_values.mean(axis=0),
                rtol=1e-9,
            )


def build_cumulative_snapshots(rows):
    """Build the small, medium and full cumulative snapshots from ordered rows."""
    third = -(-len(rows) // 3)
    return {"small": rows[:third], "medium": rows[: 2 * third], "full": rows}


def impute_and_filter(rows):
    """Impute null features with the mean and drop rows whose discount is outside 0-100%."""
    means = dict(zip(FEATURES, np.nanmean(to_feature_matrix(rows), axis=0)))
    imputed = [
        row | {name: mean for name, mean in means.items() if row[name] is None}
        for row in rows
    ]
    return [row for row in imputed if 0 <= row["discount_percentage"] <= 100]
