"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import hashlib
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import bpe, queries
from rollbook.llm.batches import TokenCache
from rollbook.llm.merge_replay import MergeTable
from tests.llm.corpus import edge_case_documents, read_stored_rows, table, write_tables
from tests.support import assert_same_rows

SINGLE_BYTES = [bytes([value]) for value in range(256)]


def tiktoken_encoding(ranks):
    pattern = bpe.SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.load_ranks(
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE, tokenizer_dir)
    )


@pytest.fixture(scope="module")
def merges(ranks):
    return MergeTable(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken_encoding(ranks).encode_ordinary


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, typical_dir, tmp_path, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = [
        *read_stored_rows(typical_dir, "documents"),
        *edge_case_documents(),
        (-1, "so long " * 700_000),
    ]
    result = queries.bpe_round_trip(spark, write_tables(tmp_path, documents=docs))
    assert_same_rows(
        result, [build_expected_row(doc_id, text or "") for doc_id, text in docs]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("asltT'.!1 \n\t\x1c\u00a0é日🙂", max_size=30) | st.text(), max_size=5
    )
)
def test_arbitrary_text_encoding_matches_tiktoken(merges, expected_ids, texts):
    ids = bpe.encode_texts(pa.array(texts, pa.string()), merges, TokenCache())
    assert ids.to_pylist() == [expected_ids(text) for text in texts]


def test_code_point_classification_matches_tiktoken():
    # These merges reveal whether a character is grouped with the preceding letter, digit or symbol.
    merges = [first + second for first in (b"a", b"1", b"!") for second in SINGLE_BYTES]
    probe_ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES + merges)}
    characters = map(chr, range(sys.maxunicode + 1))
    encodable = (char for char in characters if unicodedata.category(char) != "Cs")
    text = "".join(f"a{char}\n1{char}\n!{char}\n" for char in encodable)
    ids = bpe.encode_texts(pa.array([text]), MergeTable(probe_ranks), TokenCache())
    assert ids.values.equals(
        pa.array(tiktoken_encoding(probe_ranks).encode_ordinary(text), pa.int32())
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=25), max_size=6),
)
def test_replay_matches_tiktoken_when_merges_rank_before_their_parts(tokens, words):
    vocabulary = SINGLE_BYTES + [token.encode() for token in tokens]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    expected = tiktoken_encoding(ranks).encode_ordinary_batch(words)
    assert MergeTable(ranks).replay(words).to_pylist() == expected


def test_lexicon_contains_most_frequent_words_and_preserves_token_ids(
    spark, ranks, expected_ids
):
    texts = [" kumquat, kumquat zebu", " zebu kumquat quokka"]
    docs = table(spark, "documents", enumerate(texts))
    lexicon = bpe.corpus_lexicon(docs, ranks, size=2)
    assert sorted(lexicon.words.to_pylist()) == [" kumquat", " zebu"]
    ids = docs.select(bpe.encode(spark, F.col("text"), ranks, lexicon))
    assert_same_rows(ids, [(expected_ids(text),) for text in texts])


def test_encode_udf_runs_once_when_ids_are_reused(spark, ranks):
    ids = bpe.encode(spark, F.col("text"), ranks).alias("ids")
    encoded = table(spark, "documents", [(1, "a")]).select(ids)
    result = encoded.withColumn("decoded", bpe.decode(spark, F.col("ids"), ranks))
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("bpe_encode(") == 1
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    rows = [
        ([ranks[b"a"], ranks[b"\xff"]],),
        ([],),
        (None,),
        ([-1],),
        ([10**6],),
        ([None],),
    ]
    ids = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids.select(bpe.decode(spark, F.col("ids"), ranks))
    assert_same_rows(decoded, [(b"a\xff",), (b"",), (b"",), (None,), (None,), (None,)])


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert queries.bpe_round_trip(spark, write_tables(tmp_path, documents=[])).isEmpty()
