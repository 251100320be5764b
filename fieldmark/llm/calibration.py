"""Platt scaling: convert a log-likelihood ratio to a probability."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit, rint

from fieldmark.functions import ColumnOrName, as_column

# Scores are clipped to [-_LIMIT, _LIMIT] and binned, so the fit collects at most 20,001 rows for any input size.
_LIMIT = 20.0
_STEPS_PER_UNIT = 500


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing logistic function of the log-likelihood ratio."""

    slope: float
    intercept: float

    def probability(self, score: ColumnOrName) -> Column:
        """Return the calibrated probability of the positive class."""
        return 1 / (1 + exp(-(self.slope * as_column(score) + self.intercept)))


def calibrate(examples: DataFrame, score_col: str, label_col: str) -> Calibration:
    """Fit the calibration curve on all ``examples``.

    If a class is missing or the fitted slope is not positive, fall back to a constant probability: the smoothed
    positive rate, which is 0.5 for empty input.
    """
    score_bin = rint(
        greatest(least(score_col, lit(_LIMIT)), lit(-_LIMIT)) * _STEPS_PER_UNIT
    ).alias("step")
    histogram = examples.groupBy(score_bin).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    bins, positives, negatives = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    fallback = Calibration(
        0.0, float(np.log((positives.sum() + 1) / (negatives.sum() + 1)))
    )
    if len(bins) < 2 or not positives.any() or not negatives.any():
        return fallback
    # Platt's smoothed targets keep the slope finite when the classes are separable.
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    slope, intercept = _fit_logistic(
        bins / _STEPS_PER_UNIT, targets, positives + negatives
    )
    return Calibration(float(slope), float(intercept)) if slope > 0 else fallback


def _fit_logistic(
    scores: np.ndarray, targets: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with Newton's method, using a line search for the step size with the lowest loss."""
    design = np.column_stack([scores, np.ones_like(scores)])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return totals @ np.logaddexp(0, logits) - targets @ logits

    weights = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (design.T * totals * probs * (1 - probs)) @ design + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (totals * probs - targets))
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(weights) - loss(new_weights) < 1e-9:
            break
        weights = new_weights
    return weights
