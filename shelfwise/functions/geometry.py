"""Vector arithmetic in z-score space.

Points are plain ``z_<feature>`` columns and every formula is expanded term by term, which keeps it inside
whole-stage code generation. The formulas are SQL strings because a few hundred terms are far quicker to parse than
to assemble from ``Column`` objects.
"""

from collections.abc import Sequence


def z_score_columns(features: Sequence[str]) -> list[str]:
    """Return the z-score column name of each feature."""
    return [f"z_{name}" for name in features]


def squared_norm(features: Sequence[str]) -> str:
    """Return SQL for a point's squared distance from the origin, which is the mean of all points."""
    return " + ".join(f"{column} * {column}" for column in z_score_columns(features))


def squared_distance(features: Sequence[str], center: str) -> str:
    """Return SQL for a point's squared Euclidean distance from the array ``center``; null if the array is null."""
    indexed_columns = enumerate(z_score_columns(features))
    return " + ".join(
        f"pow({column} - get({center}, {index}), 2D)"
        for index, column in indexed_columns
    )


def mean_point(features: Sequence[str]) -> str:
    """Return SQL for the centroid of a group of points, as an array."""
    return (
        f"array({', '.join(f'avg({column})' for column in z_score_columns(features))})"
    )
