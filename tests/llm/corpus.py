"""Helpers for building small corpus tables. All text here is synthetic test data."""

import random
import re
import string
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook import storage

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
# Added to every table to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "weight",
    "score",
    "word",
    "start",
    "text_key",
    "doc_key",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  two  Words ",
    "it's  'll 'S don't\n\n  x \u00a0 y\u2003\u2003z\x1c\x85 \x00",
    "\ufeffÉCOLE İstanbul ΣΟΦΟΣ straße J\u030c e\u0301 \u0301",
    "日本語のテキスト 🙂👩‍👩‍👧 ١٢٣ Ⅷ 3.14",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3_001 + " " + "ab" * 2_000 + "!" * 999,
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def arrow_table(name, rows):
    fields = SCHEMAS[name]
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    for column in ("source", *CONFLICTING_COLUMN_NAMES):
        table = table.append_column(column, pa.array([column] * len(rows), pa.string()))
    return table


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, list(rows)))


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, list(rows)), Path(folder, f"{name}.parquet"))
    return str(folder)


def read_stored_rows(data_dir, name):
    stored_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(SCHEMAS[name])
    )
    return [tuple(row.values()) for row in stored_table.to_pylist()]


def edge_case_documents():
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=100_000))
    return [*rows, rows[4], (rows[3][0], "Another"), (None, "no id here"), (None, None)]


def generate_text(seed, num_words):
    """Generate a list of random words, mixing a few frequent stop words with many rare words."""
    rng = random.Random(seed)
    stop_words = ("the", "of", "and", "to", "in")
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=2))
        )
        for _ in range(num_words)
    ]


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def only_sql_functions():
    """Assert that tables stored in the block use no Python UDFs, cartesian or nested-loop joins."""
    original_store = storage.store

    def check_and_store(frame, location):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan
        )
        return original_store(frame, location)

    with mock.patch.object(storage, "store", check_and_store):
        yield
