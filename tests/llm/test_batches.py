"""Test that tasks process a few megabytes at a time and leave the session config unchanged."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import bpe, queries
from rollbook.llm.batches import BATCH_BYTES, ID_LIST_TYPE, in_small_batches, map_slices
from tests.llm.corpus import edge_case_documents, read_stored_rows, write_tables
from tests.support import assert_same_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_ARRAYS = st.lists(st.none() | st.text(max_size=9)).map(
    lambda texts: pa.array(texts, pa.string())
)
ID_LIST_ARRAYS = st.lists(st.none() | st.lists(st.integers(0, 9))).map(
    lambda ids: pa.array(ids, ID_LIST_TYPE)
)


@given(TEXT_ARRAYS | ID_LIST_ARRAYS, st.integers(1, 40))
def test_slices_preserve_values_and_exceed_limit_only_by_last_value(values, max_bytes):
    def check_slice(chunk):
        leading_values = [value for value in chunk.to_pylist()[:-1] if value]
        assert (
            sum(
                len(v.encode()) if isinstance(v, str) else 4 * len(v)
                for v in leading_values
            )
            < max_bytes
        )
        return chunk

    assert map_slices(check_slice, values, max_bytes).equals(values)


def test_batch_limit_is_reset_on_failure_and_respects_caller_override(cluster):
    @in_small_batches
    def fail(docs):
        raise LookupError(docs.sparkSession.conf.get(MAX_BATCH_BYTES_KEY))

    with pytest.raises(LookupError, match=str(BATCH_BYTES)):
        fail(docs=cluster.range(1))
    assert cluster.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    cluster.conf.set(MAX_BATCH_BYTES_KEY, "12345")
    with pytest.raises(LookupError, match="12345"):
        fail(cluster.range(1))
    assert cluster.conf.get(MAX_BATCH_BYTES_KEY) == "12345"


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.archived_pages, queries.stored_token_ids],
)
def test_queries_leave_session_conf_unchanged(
    cluster, typical_dir, tokenizer_dir, query
):
    original_conf = cluster.conf.getAll
    assert not query(cluster, typical_dir).isEmpty()
    assert cluster.conf.getAll == original_conf


@pytest.mark.parametrize("query", [queries.quality_scores, queries.bpe_round_trip])
def test_lazy_results_are_independent_of_batch_size(
    cluster, typical_dir, tokenizer_dir, tmp_path, query
):
    documents = read_stored_rows(typical_dir, "documents") * 5 + list(
        edge_case_documents()
    )
    assert sum(len(text or "") for _, text in documents) > 2 * BATCH_BYTES
    write_tables(
        tmp_path, documents=documents, labels=read_stored_rows(typical_dir, "labels")
    )
    original_conf = cluster.conf.getAll
    result = query(cluster, str(tmp_path))
    if "score" in result.columns:
        result = result.withColumn("score", F.round("score", 4))
    assert cluster.conf.getAll == original_conf
    baseline = result.toArrow()
    cluster.conf.set(MAX_BATCH_BYTES_KEY, str(BATCH_BYTES // 8))
    assert_same_rows(result.select("*"), baseline)


def test_large_batch_round_trips_through_bpe(cluster, typical_dir, tokenizer_dir):
    ranks = bpe.load_ranks(
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE, tokenizer_dir)
    )
    docs = queries.read_table(cluster, typical_dir, "documents").coalesce(1)
    docs = docs.select(F.repeat("text", 5).alias("text"))
    encoded = docs.withColumn("ids", bpe.encode(cluster, F.col("text"), ranks))
    decoded = bpe.decode(cluster, F.col("ids"), ranks).cast("string")
    bytes_by_match = (
        encoded.groupBy(decoded == F.col("text"))
        .agg(F.sum(F.octet_length("text")))
        .collect()
    )
    assert (
        dict(bytes_by_match).keys() == {True}
        and dict(bytes_by_match)[True] > 2 * BATCH_BYTES
    )
