"""Interpolated Kneser-Ney probabilities from a bounded table of n-gram counts.

Each n-gram is encoded as a base-``size`` integer with one digit per symbol, where ``size`` is the
vocabulary size. The predicted symbol is the least significant digit.
"""

from typing import NamedTuple

import numpy as np

DISCOUNT = 0.75


class _NgramLevel(NamedTuple):
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray


class KneserNey:
    """An n-gram model whose lowest order backs off to a distribution that models can share."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, backoff: np.ndarray
    ) -> None:
        self._backoff = backoff
        self._size = len(backoff)
        self._levels = []
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        for length in range(order, 0, -1):
            contexts, context_indices = np.unique(
                ngrams // self._size, return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            followers = np.bincount(context_indices)
            self._levels.insert(
                0, _NgramLevel(ngrams, counts, contexts, totals, followers)
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(
                ngrams % self._size ** (length - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probs = self._backoff[ngrams % self._size]
        for length, level in enumerate(self._levels, 1):
            suffixes = ngrams % self._size**length
            total = _lookup_or_zero(
                level.contexts, level.totals, suffixes // self._size
            )
            backoff_mass = DISCOUNT * _lookup_or_zero(
                level.contexts, level.followers, suffixes // self._size
            )
            discounted = np.maximum(
                _lookup_or_zero(level.grams, level.counts, suffixes) - DISCOUNT, 0
            )
            probs = np.where(
                total > 0,
                (discounted + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
        return probs


def compute_continuation_probs(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Return each symbol's continuation probability, with add-one smoothing."""
    counts = np.bincount(np.unique(ngrams % size**2) % size, minlength=size) + 1
    return counts / counts.sum()


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys))
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)
