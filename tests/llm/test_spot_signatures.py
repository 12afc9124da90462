"""Test spot signatures against a Python reference, and clustering against all-pairs comparison."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm import set_matching, spot_signatures
from rollbook.llm.spot_signatures import SpotSignatureConfig
from tests.llm.corpus import (
    connected_components,
    edge_case_documents,
    only_sql_functions,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support import assert_same_rows

SETS_SCHEMA = "doc_id bigint, members array<bigint>"


def reference_signatures(text, config=SpotSignatureConfig()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stopwords = {*config.anchors, *config.skipped}
    content_words, spots = [], []
    for word in words:
        if word in config.anchors:
            spots.append((word, len(content_words)))
        if word not in stopwords:
            content_words.append(word)
    spots = [(anchor, start) for anchor, start in spots if start < len(content_words)]
    spots += [("", start) for start in range(1 if spots else len(content_words))]
    span = config.length * config.distance
    chains = {
        (anchor, *content_words[start : start + span : config.distance])
        for anchor, start in spots
    }
    return chains or {text} - {None, ""}


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def reference_clusters(sets, percent):
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * len(left | right)
    ]
    return connected_components(sets, edges)


@pytest.mark.parametrize(
    "spotting",
    [SpotSignatureConfig(), SpotSignatureConfig(["the", "of"], ["and"], 2, 3)],
)
def test_fingerprint_similarity_matches_reference(spark, spotting):
    article = " ".join(generate_text(1, 300))
    texts = [text for _, text in edge_case_documents()]
    texts += [
        article,
        article.upper(),
        f"Home Login {article} Share",
        article[:700],
        f"{article} the",
    ]
    texts += [
        "the of the",
        "of the",
        "?!",
        "x y z",
        "y z",
        " ".join(generate_text(2, 600_000)) + article,
    ]
    docs = table(spark, "documents", enumerate(texts))
    with only_sql_functions():
        stored = storage.stage(spot_signatures.fingerprint_documents(docs, spotting))
    sets = stored.select(
        "doc_id", spot_signatures.from_fingerprint(F.col("fingerprint"))
    )
    computed = docs.select(
        "doc_id", spot_signatures.compute_signatures(F.col("text"), spotting)
    )
    assert_same_rows(sets, computed)

    pairs = sets.toDF("a", "one").crossJoin(sets.toDF("b", "other"))
    reference_sets = list(
        enumerate(reference_signatures(text, spotting) for text in texts)
    )
    assert_same_rows(
        pairs.select(
            "a",
            "b",
            F.size("one"),
            spot_signatures.jaccard_similarity(pairs.one, pairs.other),
        ),
        [
            (a, b, len(left), jaccard(left, right))
            for a, left in reference_sets
            for b, right in reference_sets
        ],
    )


def test_clusters_match_all_pairs_reference(spark, typical_dir):
    rows = read_stored_rows(typical_dir, "documents")
    sets = {doc_id: reference_signatures(text) for doc_id, text in rows}
    with only_sql_functions():
        groups = spot_signatures.group_by_fingerprint(
            table(spark, "documents", rows), percent=70
        )
    expected = reference_clusters(sets, 70)
    assert len(set(expected.values())) < 0.95 * len(rows)
    assert_same_rows(
        groups,
        [
            (doc_id, len(sets[doc_id]), root, doc_id == root)
            for doc_id, root in expected.items()
        ],
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_finds_all_matches_among_dense_sets_of_varying_size(
    cluster, nothing_is_small, monkeypatch, percent
):
    monkeypatch.setattr(set_matching, "_CLAN_SIZE", 2)
    rng, sets = random.Random(percent), {}
    for doc_id in range(500):
        group = rng.randrange(12)
        pool = range(20 * group, 20 * group + 4 * group + 3)
        unique_members = range(-4 * doc_id - rng.choice([0, 0, 1, 3]), -4 * doc_id)
        sets[doc_id] = {
            *rng.sample(pool, rng.randint(len(pool) // 2, len(pool))),
            *unique_members,
        }
    rows = [(doc_id, list(members)) for doc_id, members in sets.items()] + [
        (500, []),
        (501, []),
    ]
    sets_df = cluster.createDataFrame(rows, SETS_SCHEMA)
    with storage.workspace(cluster) as materialize:
        clusters_df = set_matching.cluster_similar_sets(
            materialize(sets_df), percent, materialize
        )
        assert_same_rows(
            clusters_df,
            [(a, b) for a, b in reference_clusters(sets, percent).items() if a != b],
        )


def test_near_duplicates_and_shared_boilerplate_need_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(3)
    size = 3_000
    comparison_counts = []
    near_duplicates = [[*rng.sample(range(100), 96), -1 - i] for i in range(size)]
    boilerplate = [
        [*range(200, 360), *range(40 * i, 40 * i + 40)] for i in range(100, size)
    ]
    verify_pairs = set_matching._confirmed

    def count_and_verify(pairs, distinct_sets, percent):
        comparison_counts.append(
            pairs.filter("component_id != other_component").count()
        )
        return verify_pairs(pairs, distinct_sets, percent)

    monkeypatch.setattr(set_matching, "_confirmed", count_and_verify)
    sets_df = spark.createDataFrame(
        enumerate(near_duplicates + boilerplate), SETS_SCHEMA
    )
    with storage.workspace(spark) as materialize:
        clusters_df = set_matching.cluster_similar_sets(
            materialize(sets_df), 80, materialize
        )
        assert_same_rows(clusters_df, [(doc_id, 0) for doc_id in range(1, size)])
    assert sum(comparison_counts) < 40 * size


def test_grouping_handles_edge_case_rows_and_empty_input(spark):
    article = " ".join(generate_text(4, 200))
    rows = [
        (1, None),
        (2, ""),
        *((doc_id, article) for doc_id in (3, 3, 4, None)),
        (5, "x"),
        (5, ""),
    ]
    size = len(reference_signatures(article))
    assert_same_rows(
        spot_signatures.group_by_fingerprint(table(spark, "documents", rows)),
        [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 5)]
        + [(3, size, 3, True), (4, size, 3, False), (None, size, None, True)],
    )
    assert spot_signatures.group_by_fingerprint(table(spark, "documents", [])).isEmpty()
