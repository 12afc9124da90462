"""Test source divergence against SQL and Python references, and each prefix refinement level."""

import re
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.llm import divergence, iceberg, queries, queries_sql
from rollbook.llm.divergence import DivergenceConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, generate_text
from tests.support import assert_same_rows

ROWS = [
    *(
        (["en", "de"][n % 2], f"s{n % 7}", " ".join(generate_text(n, 60 + n)))
        for n in range(60)
    ),
    *(
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in [(None, "é"), ("", None)] * 2
    ),
    *[("en", "twin a", "The tie, tied; TIES tie7tie")] * 3,
    *[("en", "twin b", "The tie, tied; TIES tie7tie")] * 3,
    *(
        ("de", "s1", f"überlänge überlängen {'ä' * 9}{'xy'[n % 2] * (n % 5)}")
        for n in range(30)
    ),
    ("en", "silent", "12 34"),
    ("en", "long", "ab abc abcd " * 300_000 + "tied"),
    ("xx", "one", "seldom"),
    ("xx", "other", None),
    ("alone", "🙂", "word"),
]


def create_docs_df(spark, rows):
    docs_df = spark.createDataFrame(rows, "lang string, source string, text string")
    return docs_df.withColumns(
        dict.fromkeys(["term", "count", "value", "rank"], F.lit("clash"))
    )


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_audit(rows, config):
    docs_by_lang = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        docs_by_lang[lang or ""][source or ""].append(extract_terms(text))
    for lang, docs_by_source in docs_by_lang.items():
        lang_docs = [words for docs in docs_by_source.values() for words in docs]
        doc_freq = Counter(term for words in lang_docs for term in set(words))
        vocab = {
            term for term, count in doc_freq.items() if count >= config.min_documents
        }

        def compute_shares(docs):
            counts = Counter(term for words in docs for term in words if term in vocab)
            smoothed_total = counts.total() + config.smoothing * len(vocab)
            scaled = {
                term: config.scale * (counts[term] + config.smoothing) for term in vocab
            }
            return {term: 1 + scaled[term] // smoothed_total for term in vocab}, counts

        baseline, _ = compute_shares(lang_docs)
        source_stats = {
            source: compute_shares(docs) for source, docs in docs_by_source.items()
        }
        for source, (shares, counts) in source_stats.items():
            others = {
                name: other_shares
                for name, (other_shares, _) in source_stats.items()
                if name != source
            }
            distances = {
                name: sum(abs(shares[t] - others[name][t]) for t in vocab)
                for name in others
            }
            excess_shares = {
                t: shares[t] - baseline[t] for t in counts if shares[t] > baseline[t]
            }
            for part, values, limit in [
                ("pair", distances, None),
                ("term", excess_shares, config.top_terms),
            ]:
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                for rank, item in enumerate(ranked, start=1):
                    yield lang, source, part, item, values[item], rank


def test_query_matches_sql_reference(spark, typical_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{typical_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.SOURCE_DIVERGENCE).to_arrow_table()
    actual = queries.source_divergence(spark, typical_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_edge_cases_match_reference_across_many_tiles(
    cluster, nothing_is_small, monkeypatch
):
    # Undersized Bloom filters let many pruned prefixes through as false positives.
    monkeypatch.setattr("rollbook.operators.bloom.BITS_PER_KEY", 3)
    config = DivergenceConfig(
        min_documents=3, top_terms=4, tile_terms=20, tile_sources=3
    )
    result_df = divergence.compute_source_divergence(
        create_docs_df(cluster, ROWS), config
    )
    assert_same_rows(result_df, reference_audit(ROWS, config))


def test_each_level_keeps_prefixes_meeting_min_document_frequency(spark):
    docs_df = create_docs_df(spark, ROWS).fillna("")
    with storage.workspace(spark) as materialize:
        term_counts_df = materialize(iceberg.compute_partial_term_counts(docs_df))
        levels = [
            level.collect()
            for level in iceberg.refine_prefixes(term_counts_df, 5, materialize)
        ]
    min_length = 0
    for level, width in zip(levels, iceberg.prefix_widths()):
        doc_freq = Counter(
            (lang or "", prefix)
            for lang, _, text in ROWS
            for prefix in {term.encode()[:width] for term in extract_terms(text)}
            if len(prefix) >= min_length
        )
        expected = [
            (*key, n, len(key[1]) < width) for key, n in doc_freq.items() if n >= 5
        ]
        assert_same_rows(level, expected)
        min_length = width
    assert len(levels) >= 3 and all(row.is_term for row in levels[-1])


def test_smoothed_share_avoids_64_bit_overflow(spark):
    count = 3 * 10**12 + 1
    total = 7 * 10**13
    n_terms = 10**9
    df = spark.createDataFrame(
        [(count, total, n_terms)], "count long, total long, n_terms long"
    )
    expected = 1 + 10**9 * (count + 5) // (total + 5 * n_terms)
    assert (
        df.select(divergence._smoothed_share("count", DivergenceConfig())).first()[0]
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert divergence.compute_source_divergence(create_docs_df(spark, [])).isEmpty()
