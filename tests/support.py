"""Helpers for building small test tables and comparing results."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook import storage
from rollbook.schemas import TABLE_SCHEMAS, Extracts

BASE_TIMESTAMP = datetime(2024, 1, 1, 12)
TUITION = {"fee_type": "Tuition Fees", "sponsor_code": "SELF", "sponsor_desc": "Self"}
REDUCTION = {
    "fee_type": "Tuition Fees",
    "sponsor_code": "DET",
    "sponsor_desc": "Tuition Fee Reduction",
}
DEPOSIT = {
    "fee_type": "Pre-Sessional Fee Deposit",
    "sponsor_code": "SELF",
    "sponsor_desc": "Self",
}


def make_fee_row(student_id, amount, entry=TUITION, **cells):
    """Build a fee ledger row for a charge to an enrolled student."""
    charge = {"transaction_type": "T", "enrolment_status": "EN"}
    return {"student_id": student_id, "amount": amount, **charge, **entry, **cells}


def make_arrow_table(name, rows):
    """Build a standard table in Arrow format from dicts.

    Omitted row, workbook and request IDs and timestamps get defaults; other fields are null.
    """
    default_timestamps = dict.fromkeys(
        ["received_at", "requested_at", "submitted_at"], BASE_TIMESTAMP
    )
    rows_with_defaults = [
        {
            "row_id": row_no,
            "workbook_id": row_no,
            "request_id": 1,
            **default_timestamps,
            **row,
        }
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(TABLE_SCHEMAS[name])
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_extracts(spark, applications=(), agents=(), fees=()):
    return Extracts(
        table(spark, "applications", applications),
        table(spark, "agents", agents),
        table(spark, "fees", fees),
    )


def write_tables(folder, **tables):
    Path(folder).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_multiset(result):
    """Convert a DataFrame, Arrow table or iterable of tuples to an unordered multiset of rows."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(_normalize_value(tuple(row)) for row in result)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {str(sorted(extra, key=str)[:3]):.900}; "
        f"{len(missing)} missing, such as {str(sorted(missing, key=str)[:3]):.900}"
    )


def assert_matches_sql(actual, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def normalize_header(header):
    """Trim and case-fold a header, collapsing whitespace and underscores to single spaces."""
    return re.sub(r"[\s_]+", " ", header.strip()).casefold()


def list_files(folder):
    """Return the sorted relative paths of all files under `folder`."""
    paths = Path(folder).rglob("*")
    return sorted(str(path.relative_to(folder)) for path in paths if path.is_file())


def fail_on_commit(path_part):
    """Return a context manager that simulates a crash before a matching commit file is written."""
    write_text = storage.write_text

    def write_or_fail(spark, location, text):
        if path_part in location:
            raise InterruptedError(f"stopped before {location}")
        write_text(spark, location, text)

    return mock.patch.object(storage, "write_text", write_or_fail)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
