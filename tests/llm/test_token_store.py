"""Test the token store with round trips and against the tokenizers library."""

import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rollbook.llm import queries, token_store
from rollbook.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return DocumentEncoder(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE, tokenizer_dir), 1
    )


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def as_bytes(ids, format_char="H"):
    return struct.pack(f"<{len(ids)}{format_char}", *ids)


def test_documents_round_trip_in_doc_id_order(
    cluster, typical_dir, tmp_path, expected_ids
):
    docs = [
        *edge_case_documents(),
        *read_stored_rows(typical_dir, "documents")[::-1],
        (-5, "7" * 1_100_000),
    ]
    result = queries.stored_token_ids(cluster, write_tables(tmp_path, documents=docs))
    rows = result.orderBy("start").collect()
    encoded = [(doc_id, expected_ids(text)) for doc_id, text in docs]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [(doc_id, len(ids), zlib.crc32(as_bytes(ids, "I"))) for doc_id, ids in encoded],
    )
    ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *ids]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("aJßÿéÉ÷!Σ's<=|>.1 \n\x1c\xa0̸̌", max_size=30) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, expected_ids, texts):
    arrays = encoder.serialize(pa.array(texts, pa.string()))
    assert arrays == [as_bytes(expected_ids(text)) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", queries.WORD_TOKENIZER_FILE])
def test_round_trip_with_32_bit_ids_and_special_tokens_as_text(
    spark, tokenizer_dir, tmp_path, name
):
    path = queries.get_tokenizer_path(name, tokenizer_dir)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = table(spark, "documents", enumerate(EDGE_CASE_TEXTS))
    token_store.write_token_store(
        docs, DocumentEncoder(path, 70_000, True), f"{tmp_path}/store"
    )
    assert_same_rows(
        token_store.read_token_store(spark, f"{tmp_path}/store").select("token_ids"),
        [([*tokenizer.encode(text or "").ids, 70_000],) for text in EDGE_CASE_TEXTS],
    )


def test_dictionary_improves_compression_and_is_validated_on_read(
    spark, encoder, tmp_path
):
    def total_shard_bytes(name):
        return sum(shard.stat().st_size for shard in (tmp_path / name).glob("*.tok"))

    texts = [
        " ".join(generate_text(i % 40, 30) + generate_text(i, 5)) for i in range(1_500)
    ]
    docs = table(spark, "documents", enumerate(texts))
    token_store.write_token_store(docs, encoder, f"{tmp_path}/with")
    token_store.write_token_store(
        docs, encoder, f"{tmp_path}/without", sample_documents=0
    )
    assert total_shard_bytes("with") < 0.7 * total_shard_bytes("without")

    (tmp_path / "with/dictionary.zdict").write_bytes(b"")
    with pytest.raises(PythonException, match="another dictionary"):
        token_store.read_token_store(spark, f"{tmp_path}/with").collect()


def test_lookup_by_id_reads_only_requested_documents(
    cluster, encoder, expected_ids, tmp_path
):
    texts = [" ".join(generate_text(i, 9)) for i in range(300)]
    store_dir = tmp_path / "my store 100%"
    docs = table(cluster, "documents", enumerate(texts))
    token_store.write_token_store(docs, encoder, str(store_dir))
    # Deliberately corrupt the first frame of every shard.
    for shard in store_dir.glob("*.tok"):
        shard.write_bytes(b"\0" * 8 + shard.read_bytes()[8:])
    result = token_store.read_token_store(cluster, str(store_dir), [1, 299, 5_000])
    starts = {
        doc_id: sum(len(expected_ids(text)) for text in texts[:doc_id])
        for doc_id in (1, 299)
    }
    assert_same_rows(
        result.drop("n_tokens"),
        [
            (doc_id, start, expected_ids(texts[doc_id]))
            for doc_id, start in starts.items()
        ],
    )


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert queries.stored_token_ids(
        spark, write_tables(tmp_path, documents=[])
    ).isEmpty()


def test_dictionary_trains_on_long_documents_and_warns_on_too_few(
    spark, encoder, tmp_path
):
    texts = [" ".join(generate_text(i, 4_000)) for i in range(20)]
    many_docs, few_docs = (
        table(spark, "documents", enumerate(texts[:count])) for count in (20, 3)
    )
    manifest = token_store.write_token_store(many_docs, encoder, f"{tmp_path}/many")
    size = (tmp_path / "many/dictionary.zdict").stat().st_size
    assert manifest.first().dictionary_bytes == size > 1_000
    with pytest.warns(UserWarning, match="too little text"):
        manifest = token_store.write_token_store(few_docs, encoder, f"{tmp_path}/few")
    assert manifest.first().dictionary_bytes == 0
