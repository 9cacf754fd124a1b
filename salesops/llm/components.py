"""Connected components within one task; ``salesops.operators.links`` finds those of a whole table."""

from __future__ import annotations

import numpy as np


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``parent`` maps every member to its set's smallest member."""
    while True:
        left, right = parent[a], parent[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up
