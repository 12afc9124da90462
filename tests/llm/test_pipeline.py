"""Test the corpus pipeline with synthetic cases injected among typical documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook import storage
from rollbook.llm import bpe, queries
from tests.llm.corpus import edge_case_documents, read_stored_rows, write_tables


@pytest.fixture(scope="module")
def good_words(typical_dir):
    """Return the words of three documents labelled good, reversed to match no existing document."""
    labels = dict(read_stored_rows(typical_dir, "labels"))
    texts = [
        text
        for doc_id, text in read_stored_rows(typical_dir, "documents")
        if labels.get(doc_id) == 1
    ]
    candidates = [
        text for text in texts if len(text) > 3_000 and not any(map(str.isdigit, text))
    ]
    return [text.split(" ")[::-1] for text in candidates[:3]]


def test_each_stage_takes_effect(
    spark, typical_dir, good_words, tmp_path, tokenizer_dir
):
    first, second, third = (" ".join(words) for words in good_words)
    benchmark = read_stored_rows(typical_dir, "benchmark")
    injected_docs = {
        -1: "!! ".join(good_words[0]).upper(),
        -4: first,
        -3: first,
        -2: f"{first} and more",
        -5: f"{second} {benchmark[0][1]}",
        -6: f'{third} jo@example.org token = "{"0a1b" * 10}"',
    }
    write_tables(
        tmp_path,
        documents=[
            *read_stored_rows(typical_dir, "documents"),
            *edge_case_documents(),
            *injected_docs.items(),
        ],
        labels=read_stored_rows(typical_dir, "labels"),
        benchmark=benchmark,
    )
    docs_df = queries.read_table(spark, str(tmp_path), "documents")
    results = [docs_df.withColumn("n_chars", F.length("text").cast("bigint"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(storage.stage(stage(spark, results[-1], str(tmp_path))))

    remaining_ids = [
        {row.doc_id for row in df.filter("doc_id < 0").collect()} for df in results[1:]
    ]
    assert remaining_ids == [
        {-2, -3, -4, -5, -6},
        {-4, -5, -6},
        {-4, -6},
        {-4, -6},
        {-4, -6},
    ]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    redacted_df, encoded_df = results[-2:]
    assert (
        redacted_df.filter("doc_id = -6").first().text
        == f'{third} <EMAIL> token = "<SECRET>"'
    )
    has_secret = F.col("text").rlike('(?i)token = "[0-9a-f]{40}"')
    assert (
        results[-3].filter(has_secret).count() > 5
        and redacted_df.filter(has_secret).isEmpty()
    )
    assert redacted_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
    ranks = bpe.load_ranks(
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE, tokenizer_dir)
    )
    decoded_df = encoded_df.select(
        "doc_id", bpe.decode(spark, F.col("token_ids"), ranks).cast("string")
    )
    assert decoded_df.exceptAll(
        redacted_df.select("doc_id", F.coalesce("text", F.lit("")))
    ).isEmpty()
    assert encoded_df.count() == redacted_df.count() > 0.7 * docs_df.count()


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir):
    write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    session = spark.newSession()
    original_conf = session.conf.getAll
    encoded_df = corpus_pipeline.run(session, str(tmp_path))
    assert session.conf.getAll == original_conf
    assert (
        encoded_df.columns == ["doc_id", "n_tokens", "token_ids"]
        and encoded_df.isEmpty()
    )
    docs_df = queries.read_table(spark, str(tmp_path), "documents")
    assert (
        corpus_pipeline.redact(spark, docs_df, str(tmp_path)).columns == docs_df.columns
    )
