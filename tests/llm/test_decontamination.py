"""Test benchmark decontamination against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from rollbook import storage
from rollbook.llm import decontamination, queries
from rollbook.llm.decontamination import MatchConfig
from tests.llm.corpus import (
    ascii_lower,
    edge_case_documents,
    only_sql_functions,
    generate_text,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support import assert_same_rows


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_ngram_index(items, ngram_size):
    index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            index[tuple(words[start : start + ngram_size])].add(item_id)
    return index


def reference_contamination(docs, items):
    index = build_ngram_index(items, 10)
    lengths = {len(ngram) for ngram in index}
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def test_overlap_matches_sliding_window_reference(spark, typical_dir, tmp_path):
    passage = " ".join(generate_text(1, 14))
    items = [
        (900, passage),
        (1_000, passage),
        (1_000, "ho " * 12),
        (None, "no id"),
        (901, None),
    ]
    items += [(902, "?!"), *[(903, "two, WORDS")] * 2, (904, "straße"), (905, "école")]
    items += read_stored_rows(typical_dir, "benchmark")
    docs = [
        (-1, f"{passage.upper()}; {passage[:-9]}"),
        (-2, "ho-" * 20_000),
        (-3, "ho " * 9),
    ]
    docs += [(-4, " ".join(generate_text(2, 150_000)) + " " + passage), (-1, "same id")]
    docs += [*read_stored_rows(typical_dir, "documents"), *edge_case_documents()]
    write_tables(tmp_path, documents=docs, benchmark=items)
    with only_sql_functions():
        result_df = storage.stage(queries.benchmark_overlap(spark, str(tmp_path)))
    assert_same_rows(
        result_df.drop("n_near_items"), reference_contamination(docs, items)
    )


def test_stored_index_supports_phrase_and_proximity_matches(cluster, nothing_is_small):
    def find_match_length(words, ngram):
        for length in range(len(ngram), min(len(ngram) + 2, len(words)) + 1):
            remaining_words = iter(words[:length])
            if words[0] == ngram[0] and all(word in remaining_words for word in ngram):
                return length
        return None

    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices("aaabbcde", k=40))) for i in range(60)]
    items = [(i, " ".join(rng.choices("abcdef", k=i % 7 + 1))) for i in range(25)]
    expected = {
        (doc_id, item_id, start, length, length - len(ngram))
        for doc_id, text in docs
        for ngram, item_ids in build_ngram_index(items, 4).items()
        for start in range(40)
        if (length := find_match_length(text.split()[start:], ngram))
        for item_id in item_ids
    }
    docs_df = table(cluster, "documents", docs)
    postings_df = storage.stage(decontamination.build_postings(docs_df))
    matches_df = decontamination.find_matching_passages(
        docs_df,
        postings_df,
        table(cluster, "benchmark", items),
        MatchConfig(words=4, slop=2),
    )
    assert {row[-1] for row in expected} == {0, 1, 2}
    assert_same_rows(matches_df.drop("doc_key"), expected)


def test_intermediate_row_counts_are_bounded_for_digit_only_text(
    spark, tmp_path, monkeypatch
):
    def track_row_count(func):
        def wrapper(*args):
            row_counts.append((df := func(*args)).count())
            return df

        return wrapper

    for step in ("_shifted", "_passages", "_walk"):
        monkeypatch.setattr(
            decontamination, step, track_row_count(getattr(decontamination, step))
        )
    rng, row_counts = random.Random(2), []
    docs = [(i, " ".join(rng.choices("0123456789", k=200))) for i in range(100)]
    items = [(i, " ".join(rng.choices("0123456789", k=30))) for i in range(1_000)]
    docs[7] = (7, f"{docs[7][1][:339]} {items[3][1]}")
    write_tables(tmp_path, documents=docs, benchmark=items)
    result_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("n_near_items"), reference_contamination(docs, items)
    )
    n_postings, (n_shifted, n_passages, n_matches) = 20_000, row_counts
    assert (
        n_shifted <= 22 * n_postings and n_passages <= n_postings and n_matches < 1_000
    )


def test_drops_only_contaminated_rows(spark):
    words = generate_text(3, 30)
    clean = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[::-1])),
        *edge_case_documents(),
    ]
    contaminated = [(1, " ".join(words[5:15])), (None, "\n".join(words).title())]
    benchmark_df = table(spark, "benchmark", [(7, " ".join(words))])
    result_df = decontamination.drop_contaminated(
        table(spark, "documents", clean + contaminated), benchmark_df
    )
    assert_same_rows(result_df, table(spark, "documents", clean))


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_table_produces_no_matches(spark, tmp_path, docs, items):
    write_tables(tmp_path, documents=docs, benchmark=items)
    result_df = queries.benchmark_overlap(spark, str(tmp_path))
    assert_same_rows(
        result_df.drop("n_near_items"), reference_contamination(docs, items)
    )
