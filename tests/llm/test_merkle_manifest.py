"""Test the Merkle manifest against a Python reference. All rows and tampering are synthetic."""

import pytest
from pyspark.sql import functions as F

from rollbook.llm.merkle_manifest import Manifest, TreeConfig, write_manifest
from tests.llm import plain_merkle
from tests.llm.corpus import EDGE_CASE_TEXTS, only_sql_functions
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Row counts are at or near powers of three, and the source names sort differently in UTF-16.
ROWS_PER_SOURCE = {
    None: 2,
    "": 1,
    "a": 3,
    "B": 4,
    "c": 9,
    "é": 10,
    "￠": 27,
    "🙂": 28,
    "g": 81,
    "h": 82,
}
ROWS = [
    (7 * i - 90 * len(source or ""), source, "en", i, f"text\n{i}")
    for i, source in enumerate(
        s for s, size in ROWS_PER_SOURCE.items() for _ in range(size)
    )
]
EDGE_CASE_ROWS = [
    *((10_000 + i, "odd", None, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20_000, "odd", "", 0, "twice")] * 2,
    (20_000, "odd", "", 0, "same id"),
    (None, "odd", "-", -1, "no id"),
    (None, None, None, None, None),
    (2**63 - 1, "long", "de", 0, "ä\n" * 2_000_000),
]


def create_docs_df(spark, rows):
    conflicting_cols = dict.fromkeys(
        ["digest", "leaf", "place", "path", "levels", "root"], F.lit("clash")
    )
    return spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(conflicting_cols)


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("merkle") / "manifest")
    with only_sql_functions():
        write_manifest(
            create_docs_df(spark, ROWS + EDGE_CASE_ROWS),
            path,
            TreeConfig(block_levels=2),
        )
    return Manifest(spark, path)


def test_proofs_match_reference_tree(manifest):
    expected = plain_merkle.proofs(ROWS + EDGE_CASE_ROWS)
    assert manifest.root == expected[0][3]
    assert_same_rows(
        manifest.proofs().collect(), [(row[0], *proof) for row, *proof in expected]
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1]], ids=["many", "one"])
def test_proofs_match_reference_with_different_arity_and_partitioning(
    cluster, tmp_path, rows
):
    new_manifest = write_manifest(
        create_docs_df(cluster, rows[::-1]), str(tmp_path / "m"), TreeConfig(arity=2)
    )
    expected = [(row[0], *proof) for row, *proof in plain_merkle.proofs(rows, arity=2)]
    assert_same_rows(new_manifest.proofs().collect(), expected)


def test_changed_row_creates_version_sharing_unchanged_nodes(spark, manifest):
    original = plain_merkle.sort_rows(ROWS + EDGE_CASE_ROWS)
    changed = {row: (*row[:4], "tampered") for row in ROWS[::9]}
    docs_df = create_docs_df(spark, [changed.get(row, row) for row in original])
    versions = manifest.versions(docs_df).collect()
    shared_nodes = dict(manifest.nodes().collect())

    def collect_leaves(node, nodes):
        children = nodes.get(node, ())
        return [
            leaf for child in children for leaf in collect_leaves(child, nodes)
        ] or [node]

    assert collect_leaves(manifest.root, shared_nodes) == [
        plain_merkle.leaf(row) for row in original
    ]
    assert len(versions) == len(original)
    assert {version.doc_id for version in versions if not version.verified} == {
        row[0] for row in changed
    }
    for version in versions:
        if version.verified:
            assert (version.folded_root, version.copied) == (manifest.root, [])
            continue
        assert len(version.copied) == len(version.path) + 1
        rows = [changed[row] if row[0] == version.doc_id else row for row in original]
        leaves = collect_leaves(
            version.folded_root, shared_nodes | dict(version.copied)
        )
        assert leaves == [plain_merkle.leaf(row) for row in rows]


def test_reports_added_changed_and_removed_rows(spark, manifest):
    moved_row = (ROWS[1][0], "elsewhere", *ROWS[1][2:])
    docs_df = create_docs_df(
        spark,
        [moved_row, *ROWS[2:], ROWS[5], *EDGE_CASE_ROWS, (30_000, "a", "en", 3, "new")],
    )
    unverified_df = (
        manifest.versions(docs_df).filter(~F.col("verified")).select("doc_id", "leaf")
    )
    assert_same_rows(
        unverified_df, [(moved_row[0], plain_merkle.leaf(ROWS[1])), (30_000, None)]
    )
    assert_same_rows(
        manifest.differences(docs_df),
        [
            (ROWS[0][0], "removed"),
            (moved_row[0], "changed"),
            (ROWS[5][0], "added"),
            (30_000, "added"),
        ],
    )


def test_skewed_source_and_duplicate_rows_are_distributed_across_tasks(
    cluster, tmp_path
):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    docs_df = cluster.range(0, 30_000, numPartitions=12).select(
        doc_id, F.lit("hot").alias("source")
    )
    new_manifest = write_manifest(docs_df, str(tmp_path / "m"), TreeConfig(["doc_id"]))
    rows_per_file = [
        count
        for _, count in new_manifest.leaves()
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_file)
        == new_manifest.leaves().select("place").distinct().count()
        == 30_000
    )
    assert max(rows_per_file) < 0.6 * 30_000
    assert new_manifest.versions(docs_df).filter("verified").count() == 30_000


def test_empty_table_has_no_root(spark, tmp_path):
    empty_manifest = write_manifest(create_docs_df(spark, []), str(tmp_path / "m"))
    assert (
        empty_manifest.root is None
        and empty_manifest.proofs().isEmpty()
        and empty_manifest.nodes().isEmpty()
    )
    assert_same_rows(
        empty_manifest.versions(create_docs_df(spark, ROWS[:1])).select("verified"),
        [(False,)],
    )
