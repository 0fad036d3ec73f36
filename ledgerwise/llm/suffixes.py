"""Suffix arrays of token sequences."""

from __future__ import annotations

import numpy as np


def suffix_array(tokens: np.ndarray, length: int) -> np.ndarray:
    """Positions sorted by the ``length`` tokens that follow, by doubling."""
    rank, width = tokens.astype(np.int64), 1
    while True:
        later = np.full(len(rank), -1, np.int64)
        later[:-width or None] = rank[width:]
        order = np.lexsort((later, rank))
        changed = (np.diff(rank[order]) != 0) | (np.diff(later[order]) != 0)
        new = np.empty_like(rank)
        new[order] = np.concatenate(([0], np.cumsum(changed)))
        rank, width = new, 2 * width
        if width >= length or width >= len(rank) or rank.max() == len(rank) - 1:
            return order
