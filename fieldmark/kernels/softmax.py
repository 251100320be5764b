"""Per-batch loss, gradient and confusion counts for a softmax classifier.

``inputs`` has one row per sample and ``weights`` one row per class. All results are sums, additive across batches.
"""

import numpy as np


def compute_training_stats(
    inputs: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    class_weights: np.ndarray,
    smoothing: float,
) -> dict[str, np.ndarray]:
    """Return the class-weighted, label-smoothed ``loss``, its ``gradient`` and ``hits`` (correct prediction count)."""
    sample_weights = class_weights[y, None]
    targets = np.eye(len(weights))[y] * (1 - smoothing) + smoothing / len(weights)
    log_probs = _log_probabilities(inputs, weights)
    return {
        "loss": -(sample_weights * targets * log_probs).sum(),
        "gradient": (sample_weights * (np.exp(log_probs) - targets)).T @ inputs,
        "hits": (log_probs.argmax(axis=1) == y).sum(),
    }


def compute_validation_stats(
    inputs: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unweighted, unsmoothed loss and the flattened (true class, predicted class) confusion matrix."""
    n_classes = len(weights)
    log_probs = _log_probabilities(inputs, weights)
    confusion = np.bincount(
        y * n_classes + log_probs.argmax(axis=1), minlength=n_classes**2
    )
    return -log_probs[np.arange(len(y)), y].sum(), confusion


def compute_hessian_bound(
    inputs: np.ndarray, y: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the Hessian of the training loss that holds for any weights (Böhning, 1992)."""
    return (class_weights[y, None] * inputs).T @ inputs / 2


def _log_probabilities(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = inputs @ weights.T
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
