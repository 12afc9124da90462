"""Task-local union-find, so that a task emits one edge per row instead of one per pair."""

import numpy as np


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return `roots` (the smallest node in each node's component) after adding the given edges."""
    while True:
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return roots
        src = src[is_disjoint]
        dst = dst[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def min_id_per_component(roots: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum of `ids` within each node's connected component."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]
