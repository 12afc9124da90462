"""Cover trees over unit vectors, with a dual-tree traversal for exact all-pairs range search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). Distances are
Euclidean, so a cosine similarity c corresponds to the distance sqrt(2 - 2c).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.forests import union_components

# Safety margin for distance bounds, far larger than any accumulated floating-point error.
TOLERANCE = 1e-6
_NODES_PER_STEP = 128


class Level(NamedTuple):
    """A tree level: each node's `centre`, covering `radius` and `parent`; each point's `node`."""

    centre: np.ndarray
    radius: np.ndarray
    parent: np.ndarray
    node: np.ndarray


class CoverTree:
    """A hierarchy of epsilon-nets: at level i each point is within 2 ** (1 - i) of its centre.

    A node's first child shares its centre, and siblings are further apart than their radius. The
    radius is halved `depth` times, followed by a leaf level with one node per point.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.points = points
        point_indices = np.arange(len(points))
        root = np.zeros(1, int)
        self.levels = [self._level(root, root, np.zeros(len(points), int))]
        for level in range(1, depth + 1):
            self.levels.append(self._refine(self.levels[-1], 2.0 ** (1 - level)))
        self.levels.append(
            self._level(point_indices, self.levels[-1].node, point_indices)
        )

    def _refine(self, parent_level: Level, radius: float) -> Level:
        """Greedily cover each node with balls of `radius`, starting from its own centre."""
        centres = parent_level.centre.tolist()
        parents = list(range(len(parent_level.centre)))
        node = parent_level.node.copy()
        outside = np.flatnonzero(self._distances(parent_level.centre[node]) > radius)
        outside = outside[np.argsort(node[outside], kind="stable")]
        for members in np.split(outside, np.flatnonzero(np.diff(node[outside])) + 1):
            vectors = self.points[members]
            uncovered = np.ones(len(members), bool)
            for i, point in enumerate(members):
                if uncovered[i]:
                    in_radius = vectors[i:] @ vectors[i] >= 1 - radius**2 / 2
                    covered = i + np.flatnonzero(in_radius & uncovered[i:])
                    node[members[covered]], uncovered[covered] = len(centres), False
                    centres.append(point)
                    parents.append(parent_level.node[point])
        return self._level(np.array(centres), np.array(parents), node)

    def _level(self, centre: np.ndarray, parent: np.ndarray, node: np.ndarray) -> Level:
        radius = np.zeros(len(centre))
        np.maximum.at(radius, node, self._distances(centre[node]))
        return Level(centre, radius, parent, node)

    def _distances(self, target_indices: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.points - self.points[target_indices], axis=1)


def cosine_to_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return (2 - 2 * cosine) ** 0.5


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (level, left nodes, right nodes) for node pairs whose points all meet `min_cosine`.

    Each matching pair of points is covered exactly once. Using the centre distance and the radii,
    a node pair is pruned if its lower distance bound exceeds the threshold, and accepted whole if
    its upper bound is within it.
    """
    max_distance = cosine_to_distance(min_cosine)

    def descend(
        depth: int,
        left_nodes: np.ndarray,
        right_nodes: np.ndarray,
        undecided: np.ndarray,
    ):
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        cosines = (
            left.points[left_level.centre[left_nodes]]
            @ right.points[right_level.centre[right_nodes]].T
        )
        if left is right:
            cosines[left_nodes[:, None] == right_nodes] = 1
        margin = np.sqrt(np.maximum(2 - 2 * cosines, 0)) - max_distance
        radii = left_level.radius[left_nodes, None] + right_level.radius[right_nodes]
        decided = (radii == 0) | (np.abs(margin) > radii + TOLERANCE)
        rows, columns = np.nonzero(undecided & decided & (cosines >= min_cosine))
        if len(rows):
            yield depth, left_nodes[rows], right_nodes[columns]

        undecided = undecided & ~decided
        if undecided.any():
            left_children, rows = _get_children(
                left, depth, left_nodes, undecided.any(axis=1)
            )
            for start in range(0, len(left_children), _NODES_PER_STEP):
                chunk = slice(start, start + _NODES_PER_STEP)
                pending = undecided[rows[chunk]]
                right_children, columns = _get_children(
                    right, depth, right_nodes, pending.any(axis=0)
                )
                yield from descend(
                    depth + 1, left_children[chunk], right_children, pending[:, columns]
                )

    root = np.zeros(1, int)
    return descend(0, root, root, np.ones((1, 1), bool))


def link_points(
    points: np.ndarray, weights: np.ndarray, n_left: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Similarity-join the first `n_left` points to the rest, or self-join them if there is no rest.

    Returns each point's total neighbour weight and the smallest index in its connected component.
    """
    depth = int(np.ceil(np.log2(8 / max(cosine_to_distance(min_cosine), 1e-3))))
    left = CoverTree(points[:n_left], depth)
    right = CoverTree(points[n_left:], depth) if n_left < len(points) else left
    sides = [(left, 0), (right, 0 if right is left else n_left)]
    totals = np.zeros(len(points))
    roots = np.arange(len(points))
    for level, *nodes in find_close_node_pairs(left, right, min_cosine):
        endpoints = (
            tree.levels[level].centre[ids] + offset
            for (tree, offset), ids in zip(sides, nodes)
        )
        roots = union_components(roots, *endpoints)
        for side in (0,) if right is left else (0, 1):
            (tree, offset), (other_tree, other_offset) = sides[side], sides[1 - side]
            this_level = tree.levels[level]
            other_level = other_tree.levels[level]
            node_weights = np.bincount(
                other_level.node, weights[other_offset:][: len(other_level.node)]
            )
            neighbour_weights = np.bincount(
                nodes[side], node_weights[nodes[1 - side]], len(this_level.centre)
            )
            members = np.flatnonzero(neighbour_weights[this_level.node])
            totals[members + offset] += neighbour_weights[this_level.node[members]]
            roots = union_components(
                roots,
                members + offset,
                this_level.centre[this_level.node[members]] + offset,
            )
    return totals.astype(np.int64) - (weights if right is left else 0), roots


def _get_children(
    tree: CoverTree, depth: int, nodes: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the children of `nodes[mask]`, grouped by parent, and each parent's `nodes` index."""
    node_positions = np.full(len(tree.levels[depth].centre), -1)
    node_positions[nodes[mask]] = np.flatnonzero(mask)
    parent_positions = node_positions[tree.levels[depth + 1].parent]
    children = np.flatnonzero(parent_positions >= 0)
    children = children[np.argsort(parent_positions[children], kind="stable")]
    return children, parent_positions[children]
