"""All products of up to three inputs as features."""

from __future__ import annotations

import numpy as np


def cubic_width(d: int) -> int:
    """Number of features that ``cubic_features`` makes of ``d`` inputs."""
    return (d + 1) * (d + 2) * (d + 3) // 6


def cubic_features(u: np.ndarray) -> np.ndarray:
    """1, then all products of one, two and three columns of ``u``, repeats allowed.

    Shorter products come first, and products of one length by ascending lists of indices.
    """
    n, d = u.shape
    i, j = np.triu_indices(d)
    pairs = u[:, i] * u[:, j]
    return np.hstack([np.ones((n, 1)), u, pairs, *(u[:, [k]] * pairs[:, i >= k] for k in range(d))])
