"""K-means initialization from a bounded-size, weighted summary of the data."""

import numpy as np

_MAX_ITERATIONS = 300
_CANDIDATES_PER_CENTRE = 4


def starting_centres(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int, seed: int
) -> list[np.ndarray]:
    """Return the centres from each of ``n_init`` k-means++ runs, with fewer than ``k`` if there are too few points."""
    rng = np.random.default_rng(seed)
    return [
        _refine_centres(points, weights, _init_centres(points, weights, k, rng))
        for _ in range(n_init)
    ]


def _distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (centres[:, :1] - points[:, 0]) ** 2 + (centres[:, 1:] - points[:, 1]) ** 2


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: pick each centre as the best of a few candidates sampled by weighted squared distance."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    scores = weights
    while len(selected) < k and scores.any():
        candidates = rng.choice(
            len(points),
            _CANDIDATES_PER_CENTRE if selected else 1,
            p=scores / scores.sum(),
        )
        candidate_distances = np.minimum(
            min_distances, _distances(points[candidates], points)
        )
        best = (candidate_distances @ weights).argmin()
        selected.append(candidates[best])
        min_distances = candidate_distances[best]
        scores = candidate_distances[best] * weights
    return points[selected]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    if len(points) <= len(centres):
        return centres
    assignments = None
    for _ in range(_MAX_ITERATIONS):
        prev_assignments, assignments = assignments, _distances(centres, points).argmin(
            axis=0
        )
        if np.array_equal(prev_assignments, assignments):
            break
        cluster_weights = np.bincount(assignments, weights, len(centres))[:, None]
        sums = np.column_stack(
            [
                np.bincount(assignments, weights * coords, len(centres))
                for coords in points.T
            ]
        )
        centres = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
    return centres
