"""Interpolated Kneser-Ney estimates from n-gram counts.

Each n-gram is encoded as an integer whose base-``n_symbols`` digits are its symbols, with the predicted symbol last.
"""

import numpy as np

DISCOUNT = 0.75


class KneserNey:
    """An n-gram model for one class. Unigrams are interpolated with ``base_probs``, a distribution shared by all classes."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, base_probs: np.ndarray
    ):
        """Build the model from distinct, ascending ``ngrams`` of the highest order and their counts, which may be zero."""
        self._floor, self._levels = base_probs, []
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        for length in range(order, 0, -1):
            contexts, context_idx = np.unique(
                ngrams // len(base_probs), return_inverse=True
            )
            self._levels.insert(
                0,
                (
                    ngrams,
                    counts,
                    contexts,
                    np.bincount(context_idx, counts),
                    np.bincount(context_idx),
                ),
            )
            # Lower orders use continuation counts: the number of distinct symbols that precede each n-gram.
            ngrams, counts = np.unique(
                ngrams % len(base_probs) ** (length - 1), return_counts=True
            )

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        n_symbols = len(self._floor)
        estimate = self._floor[ngrams % n_symbols]
        for length, (seen_ngrams, counts, contexts, totals, type_counts) in enumerate(
            self._levels, 1
        ):
            suffixes = ngrams % n_symbols**length
            total = _lookup_or_zero(contexts, totals, suffixes // n_symbols)
            discounted_count = np.maximum(
                _lookup_or_zero(seen_ngrams, counts, suffixes) - DISCOUNT, 0
            )
            backoff_mass = DISCOUNT * _lookup_or_zero(
                contexts, type_counts, suffixes // n_symbols
            )
            estimate = np.where(
                total > 0,
                (discounted_count + backoff_mass * estimate) / np.maximum(total, 1),
                estimate,
            )
        return estimate


def shared_base_distribution(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    """Compute each symbol's continuation probability over the n-grams of all classes, with add-one smoothing."""
    counts = (
        np.bincount(np.unique(ngrams % n_symbols**2) % n_symbols, minlength=n_symbols)
        + 1
    )
    return counts / counts.sum()


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys))
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[idx] == query_keys, values[idx], 0)
