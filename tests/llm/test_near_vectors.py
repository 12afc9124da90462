"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbook.llm import cover_tree, near_vectors, queries
from tests.llm.corpus import connected_components, read_stored_rows, table, write_tables
from tests.support import assert_same_rows


def brute_force_duplicates(rows, min_cosine=0.93):
    groups = defaultdict(list)
    for vec_id, vector, label in rows:
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups[label, len(values)].append((vec_id, values / np.linalg.norm(values)))
    edges = []
    for members in groups.values():
        ids, unit_vectors = zip(*members)
        similar_indices = np.nonzero(
            np.array(unit_vectors) @ np.array(unit_vectors).T >= min_cosine
        )
        edges += [(ids[i], ids[j]) for i, j in zip(*similar_indices) if i != j]
    components = connected_components([row[0] for row in rows], edges)
    degrees = Counter(src for src, _ in edges)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors around six centres, ranging from tightly clustered to unclustered."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    points += rng.normal(size=points.shape) * rng.choice(
        [1e-9, 0.01, 0.25, 3], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_groups_match_brute_force_reference(spark, typical_dir, tmp_path):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    near_duplicates = [
        [1.0, 0.0],
        [1.0, -0.0],
        [3e38, 0.0],
        [1e-44, 0.0],
        [1.0, 0.0, 0.0],
        [1.0, 0.39],
    ]
    boundary_cases = [
        [1, 0, 0, 0, 0, 0],
        [93, 36, 7, 2, 1, 1],
        [93, -36, -7, -2, -1, -2],
    ]
    vectors = [
        *invalid,
        *near_duplicates,
        *boundary_cases,
        *make_clustered_vectors(1, 300, 64).tolist(),
    ]
    rows = [
        *read_stored_rows(typical_dir, "embeddings"),
        (-1, [1.0, 0.0], None),
        (-2, [1.0, 0.0], None),
    ]
    rows += [(vec_id, vector, 3) for vec_id, vector in enumerate(vectors, start=10_000)]
    write_tables(tmp_path, embeddings=[*rows, rows[-1], (None, [1.0, 0.0], 3)])
    result_df = queries.near_vector_groups(spark, str(tmp_path))
    assert_same_rows(result_df, [*brute_force_duplicates(rows), (None, 0, None, True)])


@pytest.fixture
def meetings(monkeypatch):
    """Record (source cell, target cell, number of points sent) for each compared cell pair."""
    pair_counts = []
    link_cells = near_vectors._link_cells

    def link_cells_spy(visits_df, min_cosine):
        pair_counts.extend(visits_df.groupBy("cell", "other").count().collect())
        return link_cells(visits_df, min_cosine)

    monkeypatch.setattr(near_vectors, "_link_cells", link_cells_spy)
    return pair_counts


def test_dense_cluster_is_grouped_without_all_pairs_comparison(cluster, meetings):
    rng = np.random.default_rng(4)
    noise = np.repeat([0.03, 0.35, 30], [1_200, 10, 60])[:, None]
    vectors = (rng.normal(size=64) + noise * rng.normal(size=(len(noise), 64))).tolist()
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(vectors + vectors[::50])
    ]
    result_df = near_vectors.group_near_vectors(
        table(cluster, "embeddings", rows), cell_size=60
    )
    assert_same_rows(result_df, brute_force_duplicates(rows))
    assert sum(count for _, _, count in meetings) < 16 * len(rows)


def test_cell_pair_pruning_preserves_all_edges(cluster, nothing_is_small, meetings):
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(make_clustered_vectors(2, 900, 3).tolist())
    ]
    result_df = near_vectors.group_near_vectors(
        table(cluster, "embeddings", rows), 0.99, cell_size=60
    )
    assert_same_rows(result_df, brute_force_duplicates(rows, 0.99))
    assert max(count for _, _, count in meetings) <= 60
    assert len(meetings) < 0.4 * len({cell for cell, _, _ in meetings}) ** 2


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("n_left", [1, 250, 700])
@pytest.mark.parametrize("cosine", [0.0, 0.93, 0.9999])
def test_traversal_returns_exact_weighted_degrees_and_components(
    dimensions, n_left, cosine
):
    points = make_clustered_vectors(dimensions, 700, dimensions)
    weights = np.arange(700) % 3 + 1
    is_left = np.arange(700) < n_left
    candidate_mask = (
        is_left[:, None] != is_left if n_left < 700 else ~np.eye(700, dtype=bool)
    )
    adjacency = (points @ points.T >= cosine) & candidate_mask
    weighted_degrees, roots = cover_tree.link_points(points, weights, n_left, cosine)
    assert weighted_degrees.tolist() == (adjacency @ weights).tolist()
    assert dict(enumerate(roots)) == connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )


def test_levels_satisfy_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(3, 500, 4)
    levels = cover_tree.CoverTree(points, depth=5).levels
    for depth in range(1, 6):
        level, radius = levels[depth], 2.0 ** (1 - depth)
        assert set(levels[depth - 1].centre) <= set(level.centre)
        assert (level.parent[level.node] == levels[depth - 1].node).all()
        assert level.radius.max() <= radius + 1e-9
        distances = np.linalg.norm(
            points[level.centre, None] - points[level.centre], axis=2
        )
        assert (
            distances[np.triu(level.parent[:, None] == level.parent, 1)] > radius - 1e-9
        ).all()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.near_vector_groups(
        spark, write_tables(tmp_path, embeddings=[])
    ).isEmpty()
