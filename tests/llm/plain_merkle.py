"""Pure-Python reference Merkle manifest over rows of (doc_id, source, lang, n_chars, text)."""

import hashlib
from itertools import groupby


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def sort_rows(rows):
    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    return sorted(rows, key=sort_key)


def build_merkle_tree(nodes, arity):
    """Return the root hash and each input node's proof path of (left, right) siblings."""
    positions, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, path in zip(positions, paths):
            start = position - position % arity
            path.append((nodes[start:position], nodes[position + 1 : start + arity]))
        positions = [position // arity for position in positions]
        nodes = [
            digest(*nodes[offset : offset + arity])
            for offset in range(0, len(nodes), arity)
        ]
    return nodes[0], paths


def proofs(rows, arity=3):
    """Return (row, leaf hash, subtree root, root, proof path) for each row, in leaf order."""
    source_groups = [
        list(group) for _, group in groupby(sort_rows(rows), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree([leaf(row) for row in group], arity)
        for group in source_groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, leaf(row), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(
            source_groups, subtrees, upper_paths
        )
        for row, path in zip(group, paths)
    ]


def root_from_proof(node, path):
    for left, right in path:
        node = digest(*left, node, *right)
    return node
