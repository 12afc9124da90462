"""Test that file-writing operators recover when a worker crashes in each task's first attempt."""

import os
import sys

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle

from rollbook.llm import queries, token_store, web_archives
from rollbook.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXTS = [" ".join(generate_text(seed, 50)) for seed in range(200)]


@pytest.fixture
def dying(cluster, tmp_path):
    """Provide a decorator that kills the worker on the second call in a task's first attempt."""
    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    crash_marker = tmp_path / "deaths"

    def inject_crash(func):
        seen_attempt_ids = set()

        def wrapper(*args):
            if (context := TaskContext.get()) and context.attemptNumber() == 0:
                if context.taskAttemptId() in seen_attempt_ids:
                    crash_marker.touch()
                    os._exit(1)
                seen_attempt_ids.add(context.taskAttemptId())
            return func(*args)

        return wrapper

    yield inject_crash
    assert crash_marker.exists()


def test_documents_are_stored_exactly_once(cluster, dying, tokenizer_dir, tmp_path):
    encoder = DocumentEncoder(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE, tokenizer_dir), 1
    )
    token_counts = [
        len(ids) // encoder.id_bytes for ids in encoder.serialize(pa.array(TEXTS))
    ]
    encoder.serialize = dying(encoder.serialize)
    store_path = str(tmp_path / "tokens")
    token_store.write_token_store(
        table(cluster, "documents", enumerate(TEXTS)), encoder, store_path
    )
    stored_df = token_store.read_token_store(cluster, store_path).drop("token_ids")
    assert_same_rows(
        stored_df,
        [(i, sum(token_counts[:i]), count) for i, count in enumerate(token_counts)],
    )


def test_pages_are_archived_exactly_once(cluster, dying, monkeypatch, tmp_path):
    monkeypatch.setattr(
        web_archives, "render_record", dying(web_archives.render_record)
    )
    pages = [
        (page_id, f"http://made-up.test/{page_id}", text)
        for page_id, text in enumerate(TEXTS)
    ]
    archive_dir = tmp_path / "archives"
    assert web_archives.write_archives(
        table(cluster, "pages", pages), str(archive_dir)
    ) == len(pages)
    assert all(file.name.endswith(".warc.gz") for file in archive_dir.iterdir())
    archived_df = web_archives.read_archives(cluster, str(archive_dir))
    assert_same_rows(archived_df.selectExpr("page_id", "url", "string(payload)"), pages)
