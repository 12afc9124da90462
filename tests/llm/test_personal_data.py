"""Test PII detection against a regex reference. All identifiers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from rollbook import storage
from rollbook.llm import personal_data, queries
from rollbook.llm.personal_data import BootstrapConfig
from tests.llm.corpus import (
    edge_case_documents,
    only_sql_functions,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support import assert_same_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


SEED_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(SEED_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in SEED_DETECTORS)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def get_discovered_values(spark, texts, config=BootstrapConfig()):
    spans_df = personal_data.find_personal_data(
        table(spark, "documents", enumerate(texts)), config
    )
    return sorted(
        texts[doc_id][span.start : span.end]
        for doc_id, spans in spans_df.collect()
        for span in spans
        if span.kind == personal_data.DISCOVERED_KIND
    )


def test_seed_spans_match_regex_reference(spark, typical_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"0159..  --+@@()a_%é🙂\n٣",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "b@c.d",
        "+1 (555) 010",
    ]
    fragments += ["4111 1111 1111 1111", "+4222222222222 2", "00000000000000"]
    fuzz_docs = [
        (-n, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(1, 3_000)
    ]
    docs = [
        *read_stored_rows(typical_dir, "documents"),
        *edge_case_documents(),
        *fuzz_docs,
        (None, "x@y.z"),
    ]
    with only_sql_functions():
        result_df = queries.personal_data_spans(
            spark, write_tables(tmp_path, documents=docs)
        )
        rows = storage.stage(result_df).collect()
    seeds_only = [
        (
            *row[:-1],
            ",".join(
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in SEED_DETECTORS
            ),
        )
        for row in rows
    ]
    assert_same_rows(seeds_only, [expected_row(*doc) for doc in docs])


@pytest.mark.parametrize("rounds", [1, 3])
def test_discovered_identifiers_bootstrap_new_patterns(spark, nothing_is_small, rounds):
    handles = [f"user_{i}7x" for i in range(8)]
    texts = [f"Please write to me{i}@example.org" for i in range(80)]
    texts += [f"Please write to {handle}" for handle in handles]
    texts += [f"Just write to {handle} for replies" for handle in handles]
    texts += [
        "Ask jo_1987 for replies",
        "We sold 1234567 units",
        "See version 2.0 of it",
    ]
    transitive_matches = ["jo_1987"] if rounds > 1 else []
    assert get_discovered_values(spark, texts, BootstrapConfig(rounds)) == sorted(
        2 * handles + transitive_matches
    )


def test_duplicate_and_ambiguous_contexts_are_not_trusted(spark):
    duplicates = ["ring us +1 555 010 0199"] * 50 + ["ring us 555 0100"]
    ambiguous = [
        f"host number {prefix}{n}" for prefix in ("10.0.0.", "90000") for n in range(9)
    ]
    assert get_discovered_values(spark, duplicates + ambiguous) == []


def test_frequent_word_is_rejected_as_pattern(spark):
    texts = [f"{'xyz'[n % 3] * (n + 1)} of 10.0.0.{n}" for n in range(9)] + [
        "a sum of 1234567"
    ]
    assert get_discovered_values(spark, texts) == ["1234567"]
    assert get_discovered_values(spark, [*texts, "one of them " * 5_000]) == []


def test_confidence_propagation_matches_reference(spark):
    rng, mentions = random.Random(4), []
    for _ in range(300):
        words = rng.choices("abcdef", k=4)
        is_seed = rng.random() < (0.9 if words[1] in "ab" else 0.3)
        value = (
            f"10.0.0.{rng.randrange(200)}"
            if is_seed
            else str(900_000 + rng.randrange(90))
        )
        mentions.append((*words[:2], value, *words[2:]))
    contexts = [
        (value, (f"{b} <>", f"{a} {b} _", f"{b} _ {c}", f"_ {c} {d}"))
        for a, b, value, c, d in mentions
    ]
    word_counts = Counter(word for mention in mentions for word in mention)
    values_by_pattern = defaultdict(list)
    contexts_by_value = defaultdict(list)
    for value, patterns in set(contexts):
        contexts_by_value[value].append(patterns)
        for pattern in patterns:
            values_by_pattern[pattern].append(value)

    def filter_by_threshold(scored):
        return Counter({key: score for key, score in scored if score >= 0.553})

    def score_pattern(pattern, values):
        frequency_penalty = (
            1 + min(word_counts[word] for word in re.findall("[a-f]", pattern)) // 100
        )
        return pattern, sum(value_scores[value] for value in values) / (
            len(values) + frequency_penalty
        )

    def score_value(value, value_contexts):
        best_scores = [
            max(pattern_scores[pattern] for pattern in patterns)
            for patterns in value_contexts
        ]
        return value, 1 if "." in value else sum(best_scores) / len(best_scores)

    value_scores = Counter(value for value in contexts_by_value if "." in value)
    for _ in range(3):
        pattern_scores = filter_by_threshold(
            score_pattern(*item) for item in values_by_pattern.items()
        )
        value_scores = filter_by_threshold(
            score_value(*item) for item in contexts_by_value.items()
        )
    expected = [
        max(value_scores[value], *map(pattern_scores.__getitem__, patterns))
        for value, patterns in contexts
    ]

    docs_df = table(spark, "documents", enumerate(map(" ".join, mentions)))
    spans_df = personal_data.find_personal_data(
        docs_df, BootstrapConfig(confidence=0.553, chance=100)
    )
    confidences = [
        spans[0].confidence if spans else 0 for _, spans in sorted(spans_df.collect())
    ]
    assert confidences == pytest.approx(expected, abs=1e-5)
    assert len(set(expected)) > 10


def test_redacts_credentials_when_enabled(spark):
    expected_by_input = {
        'token = "0f1e2d3c4b5a69788796a5b4"': 'token = "<SECRET>"',
        "DB_PASSWORD=hunter2hunter; next": "DB_PASSWORD=<SECRET>; next",
        "api-key:   'only-letters'": "api-key:   '<SECRET>'",
        f"use AKIA{'MADEUP' * 2}ONLY here": "use <SECRET> here",
        "Bearer abc.def.12345 or ghp_madeUpForThisTestOnly": "Bearer <SECRET> or <SECRET>",
        **{
            text: text
            for text in ("the secret: kindness matters", 'name = "something"')
        },
    }
    docs_df = table(spark, "documents", enumerate(expected_by_input))
    redacted_df = personal_data.redact_personal_data(
        docs_df, personal_data.CONFIG_WITH_CREDENTIALS
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"), enumerate(expected_by_input.values())
    )


def test_redaction_masks_only_detected_spans(spark):
    expected_by_input = {
        "🙂 a@b.co\ufeff, 10.0.0.1.": "🙂 <EMAIL>\ufeff, <IP>.",
        "1.2.3.4@x.org4 and +1 555 010 0199@y.de!": "<EMAIL> and <PHONE>!",
        "\ufeff4111-1111-1111-1111": "\ufeff<CARD>",
        "Version 2.0 of 300.1.1.1": "Version 2.0 of 300.1.1.1",
        "é 10.0.0.1," * 30_000: "é <IP>," * 30_000,
        **{
            text: text for text in ("1" * 300_000, "1-" * 150_000, "a." * 150_000 + "@")
        },
        "x@" + "a." * 100_000: "<EMAIL>.",
    }
    docs_df = table(
        spark, "documents", [*enumerate(expected_by_input), *edge_case_documents()]
    )
    redacted_df = personal_data.redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [*enumerate(expected_by_input.values()), *edge_case_documents()]
    assert_same_rows(redacted_df, table(spark, "documents", expected))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.personal_data_spans(
        spark, write_tables(tmp_path, documents=[])
    ).isEmpty()
