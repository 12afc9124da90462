"""Test the quality classifier on held-out labels."""

import zlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import network, quality, queries, word_vectors
from rollbook.llm.batches import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support import assert_same_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_without_leakage(spark, typical_dir, tmp_path):
    labels = dict(read_stored_rows(typical_dir, "labels"))
    scores = queries.quality_scores(spark, typical_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.03
    )

    flipped = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    write_tables(
        tmp_path, documents=read_stored_rows(typical_dir, "documents"), labels=flipped
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_scores_edge_cases_and_drops_low_quality_rows(spark):
    good_docs = [(i, " ".join(generate_text(i, 80))) for i in range(30)]
    # Synthetic low-quality documents.
    bad_docs = [(i, "!! ".join(generate_text(i, 80)).upper()) for i in range(30, 50)]
    labels = [(i, int(i < 30)) for i in range(0, 50, 2)]
    labels += [(0, 1), (1, 0), (1, 1), (3, None), (5, 7), (None, 0), (999, 0)]
    docs_df = table(
        spark,
        "documents",
        [*good_docs, *bad_docs, *edge_case_documents(), (-1, "so long " * 700_000)],
    )
    model = quality.fit_quality_model(
        docs_df, table(spark, "labels", labels), max_examples=22
    )
    assert all(
        0 <= score <= 1
        for (score,) in docs_df.select(model.score(F.col("text"))).collect()
    )
    filtered_df = quality.filter_by_quality(
        table(spark, "documents", good_docs + bad_docs), model
    )
    assert_same_rows(filtered_df, table(spark, "documents", good_docs))


@pytest.mark.parametrize(
    ("docs", "labels", "scores"),
    [
        ([], [], []),
        ([(2, "a"), (3, None)], [], [0.5] * 2),
        ([(2, "a")], [(2, 1)], [2 / 3]),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, docs, labels, scores):
    docs = table(spark, "documents", docs)
    model = quality.fit_quality_model(docs, table(spark, "labels", labels))
    actual = [score for (score,) in docs.select(model.score(F.col("text"))).collect()]
    assert actual == pytest.approx(scores)


def test_similar_contexts_give_similar_vectors_regardless_of_partitioning(spark):
    texts = [
        "feed your cat every morning",
        "feed your dog every morning",
        "we sell iron by weight",
    ]
    docs_df = table(spark, "documents", enumerate(texts * 5))
    vectors = word_vectors.learn_context_vectors(docs_df.repartition(4))
    assert np.array_equal(
        vectors, word_vectors.learn_context_vectors(docs_df.coalesce(1))
    )
    pooled = word_vectors.pool_texts(pa.array(["cat", "dog", "iron"]), vectors)
    cat, dog, iron = pooled[:, : word_vectors.DIMENSIONS]
    assert cat @ dog > cat @ iron + 0.1


def test_context_vectors_and_pooling_match_reference(spark):
    def normalize(vector):
        return vector / max(np.linalg.norm(vector), 1e-9)

    def hash_word(word):
        buckets, positions = word_vectors._hash_words(split_words(pa.array([word])))
        vector = np.zeros(word_vectors.DIMENSIONS)
        for position, sign in zip(positions, (1, -1, 1, -1)):
            vector[position[0]] += sign
        return buckets[0], vector

    texts = [
        generate_text(1, 40),
        ["One"],
        ["é!", "é!", "7"],
        generate_text(2, 9),
        generate_text(1, 40),
    ]
    hashed_texts = [[hash_word(word) for word in words] for words in texts]
    context_sums = np.zeros((word_vectors.NUM_HASH_BUCKETS, word_vectors.DIMENSIONS))
    for words in hashed_texts:
        for (i, (bucket, _)), (j, (_, vector)) in permutations(enumerate(words), 2):
            context_sums[bucket] += np.roll(vector, int(j < i)) * (abs(i - j) <= 2)
    joined_texts = [" ".join(words) for words in texts]
    context_vectors = word_vectors.learn_context_vectors(
        table(spark, "documents", enumerate(joined_texts))
    )
    assert np.allclose(
        context_vectors, np.apply_along_axis(normalize, 1, context_sums), atol=1e-3
    )

    features = word_vectors.pool_texts(pa.array(joined_texts), context_vectors)
    for text, words, pooled in zip(texts, hashed_texts, features):
        vectors = np.array(
            [
                normalize(context_vectors[bucket] + vector / 2)
                for bucket, vector in words
            ]
        )
        mean, n_words = vectors.mean(axis=0), len(words)
        cosines = [
            sum(map(np.dot, vectors, vectors[lag:])) / n_words for lag in (1, 2, 3, 4)
        ]
        summary_stats = [
            np.linalg.norm(mean),
            len(set(text)) / n_words,
            np.log1p(n_words) / 10,
        ]
        assert np.allclose(
            pooled, [*mean, *vectors.std(axis=0), *cosines, *summary_stats], atol=1e-3
        )


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    vectors = np.random.default_rng(0).normal(
        size=(word_vectors.NUM_HASH_BUCKETS, word_vectors.DIMENSIONS)
    )
    texts = pa.array([" ".join(generate_text(1, 1_000)), *EDGE_CASE_TEXTS])
    expected = word_vectors.pool_texts(texts, vectors)
    monkeypatch.setattr(word_vectors, "_WORDS_PER_STEP", 37)
    assert np.allclose(word_vectors.pool_texts(texts, vectors), expected, atol=1e-4)
    assert not expected[1:4].any()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2_000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    model = network.fit_network(points[:1_500], labels[:1_500])
    assert np.mean((model.probabilities(points[1_500:]) > 0.5) == labels[1_500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
