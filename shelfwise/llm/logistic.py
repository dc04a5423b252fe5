"""Sparse logistic regression on binary features, fitted by coordinate descent on an in-memory sample."""

import numpy as np

MAX_ITERATIONS = 300
TOLERANCE = 1e-4
# Clip Newton steps, which overshoot where the loss is flat.
_MAX_STEP = 1.0
# A pseudocount of 0.5 per class keeps the bias finite when a class is missing.
_PRIOR_EXAMPLES = 1.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _newton_step(gradient: float, hessian: float) -> float:
    return min(max(-gradient / max(hessian, 1e-9), -_MAX_STEP), _MAX_STEP)


def fit_logistic(
    feature_rows: list[np.ndarray],
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float,
    coupling: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the bias and weights ``w >= 0`` that minimise the total log loss plus regularisation.

    ``feature_rows`` holds the indices of the examples that have each feature. The regularisation term is
    ``l1_penalties @ w + (l2_penalty * w @ w + w @ coupling @ w) / 2``, where ``coupling`` may cover just the leading
    features.
    """
    bias = float(
        np.log(
            (labels.sum() + _PRIOR_EXAMPLES / 2)
            / ((1 - labels).sum() + _PRIOR_EXAMPLES / 2)
        )
    )
    weights, logits = np.zeros(len(feature_rows)), np.full(len(labels), bias)

    def update_weight(feature: int) -> float:
        rows = feature_rows[feature]
        probs = _sigmoid(logits[rows])
        gradient = (
            (probs - labels[rows]).sum()
            + l1_penalties[feature]
            + l2_penalty * weights[feature]
        )
        hessian = probs @ (1 - probs) + l2_penalty
        if feature < len(coupling):
            gradient += coupling[feature] @ weights[: len(coupling)]
            hessian += coupling[feature, feature]
        step = max(_newton_step(gradient, hessian), -weights[feature])
        weights[feature] += step
        logits[rows] += step
        return abs(step)

    # Iterate over the active set until it converges, then sweep all features to see whether any others become active.
    full_sweep = True
    for _ in range(MAX_ITERATIONS):
        max_change = max(
            map(
                update_weight,
                range(len(feature_rows)) if full_sweep else np.flatnonzero(weights),
            ),
            default=0.0,
        )
        probs, prior = _sigmoid(logits), _sigmoid(bias)
        step = _newton_step(
            (probs - labels).sum() + _PRIOR_EXAMPLES * (prior - 0.5),
            probs @ (1 - probs) + _PRIOR_EXAMPLES * prior * (1 - prior),
        )
        bias += step
        logits += step
        converged = max(max_change, abs(step)) < TOLERANCE
        if converged and full_sweep:
            break
        full_sweep = converged
    return float(bias), weights
