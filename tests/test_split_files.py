"""Tests that parallel file reads preserve rows and row order regardless of split boundaries."""

import csv
import gzip
import io
import random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook import storage
from rollbook.plans.reports import current_report
from rollbook.schemas import TABLE_SCHEMAS
from rollbook.sources import csv_files
from rollbook.sources.extracts import Source, read_extract
from rollbook.sources.files import list_files, list_entries_by_depth
from rollbook.sources.tables import read_extract_tables
from rollbook.sources.xlsx import read_first_sheet
from tests.handmade_xlsx import build_workbook
from tests.plain_xlsx import deduplicate_headers
from tests.support import assert_same_rows, read_table_rows

CELLS = ["student_id", "assisting_code", "assisting_name"]
# Field contents that look like whole records or record endings when a split starts inside them.
SPECIAL_TOKENS = (
    "a",
    " é🙂 ",
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '",\n"',
    "1,x,y\n2,x,y\n",
    "\\",
)
SINGLE_LINE_TOKENS = (
    *filter({"\r", "\n"}.isdisjoint, SPECIAL_TOKENS),
    "#",
    "\t",
    "\0",
    "\x85",
)


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


def read_agents_in_order(session, location):
    agents = read_extract(session, Source(str(location), "csv"), "agents").orderBy(
        "row_id"
    )
    return [list(row) for row in agents.select(*CELLS).collect()]


def to_csv(rows, line_ending="\n"):
    def quote_if_needed(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",\r\n')
            else value
        )

    return "".join(
        ",".join(map(quote_if_needed, row)) + line_ending for row in [CELLS, *rows]
    )


def generate_edge_case_rows(seed, n_rows, tokens=SPECIAL_TOKENS):
    rng = random.Random(seed)
    return [
        [str(i), *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2))]
        for i in range(n_rows)
    ]


@pytest.mark.parametrize(("size", "broadcast_bytes"), [(997, 1 << 20), (3_001, -1)])
def test_multiline_csv_file_is_read_in_parallel(
    spark, tmp_path, monkeypatch, size, broadcast_bytes
):
    monkeypatch.setattr("rollbook.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rows = generate_edge_case_rows(size, 900)
    # This field spans entire splits, so those splits contain no quote characters.
    rows[400][1] = "7,like,records\n" * 700
    (tmp_path / "agents.csv").write_bytes(to_csv(rows).encode())
    session = session_with_split_size(spark, size)
    assert read_agents_in_order(session, tmp_path / "agents.csv") == rows

    records = csv_files.read_records(session, str(tmp_path))
    rows_per_file = (
        session.read.parquet(*records.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert rows_per_file.count() >= 5 and rows_per_file.agg(F.max("count")).first()[
        0
    ] < 0.5 * len(rows)


def test_reads_parts_with_mixed_line_endings_boms_and_compression(spark, tmp_path):
    parts = [generate_edge_case_rows(seed, 60) for seed in range(4)]
    (tmp_path / "a.csv").write_bytes(to_csv(parts[0], "\r\n").encode("utf-8-sig"))
    (tmp_path / "b.csv").write_bytes(to_csv(parts[1], "\r").encode())
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(to_csv(parts[2]).rstrip("\n").encode())
    )
    (tmp_path / "d.csv").write_bytes(b"")
    (tmp_path / "e.csv").write_bytes(to_csv([]).encode())
    (tmp_path / "f.csv").write_bytes(("\n" + to_csv(parts[3], "\n\n")).encode())
    assert read_agents_in_order(session_with_split_size(spark, 500), tmp_path) == [
        row for part in parts for row in part
    ]


def test_unescaped_quote_does_not_corrupt_other_records(spark, tmp_path):
    text = to_csv(generate_edge_case_rows(5, 40)).replace(
        "\n20,", '\n99,5" disk,x\n20,'
    )
    (tmp_path / "agents.csv").write_bytes(text.encode() + b'41,,""\n42,\xff,short')
    expected = list(csv.reader(io.StringIO(text, newline="")))[1:]
    rows = read_agents_in_order(
        session_with_split_size(spark, 200), tmp_path / "agents.csv"
    )
    assert rows == [*expected, ["41", None, ""], ["42", "\ufffd", "short"]]
    assert ["99", '5" disk', "x"] in rows


def test_single_line_and_multiline_readers_match_on_single_line_csv(spark, tmp_path):
    parts = [generate_edge_case_rows(seed, 80, SINGLE_LINE_TOKENS) for seed in range(4)]
    edge_case_lines = (
        b'#1,,""\n2,\xff\n3,5" disk,"a"b,surplus\n , ,\n,\n\x004,a,b\n'
        + to_csv([]).encode()
    )
    (tmp_path / "a.csv").write_bytes(to_csv(parts[0], "\r\n").encode("utf-8-sig"))
    (tmp_path / "b.csv").write_bytes(to_csv(parts[1], "\r").encode())
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(to_csv(parts[2]).rstrip("\n").encode())
    )
    (tmp_path / "d.csv").write_bytes(b"")
    (tmp_path / "e.csv").write_bytes(
        ("\n" + to_csv(parts[3], "\n\n")).encode() + edge_case_lines
    )
    session = session_with_split_size(spark, 500)
    schema = StructType([TABLE_SCHEMAS["agents"][name] for name in CELLS])
    layouts = csv_files.read_multiline_layouts(session, str(tmp_path))
    multiline_rows, single_line_rows = (
        [
            list(row)
            for row in layout.parse(schema, True)
            .orderBy("row_id")
            .select(*CELLS)
            .collect()
        ]
        for layout in [
            *layouts,
            csv_files.detect_single_line_layout(session, str(tmp_path)),
        ]
    )
    assert single_line_rows == multiline_rows and single_line_rows[-1] == CELLS
    assert single_line_rows[:-7] == [row for part in parts for row in part]


def test_single_line_csv_is_read_without_staging(spark, tmp_path):
    lines = (
        f'{number},"1,250.00",{"EN" if number % 2 else "WD"}\n'
        for number in range(2_000)
    )
    (tmp_path / "fees.csv").write_text(
        "student_id,amount,enrolment_status\n" + "".join(lines)
    )
    fees = read_extract(
        session_with_split_size(spark, 4_000), str(tmp_path / "fees.csv"), "fees"
    )
    enrolled = fees.where("enrolment_status = 'EN'").select("student_id")
    assert_same_rows(enrolled, [(str(number),) for number in range(1, 2_000, 2)])
    assert fees.inputFiles() == [(tmp_path / "fees.csv").as_uri()]
    assert fees.select(F.spark_partition_id()).distinct().count() >= 8
    plan = enrolled._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(enrolment_status,EN)" in plan and "amount" not in plan


@pytest.mark.parametrize(
    "files",
    [
        {"a.csv": "a,b\n" + "1,2\n" * 20_000 + '3,"late\nbreak"\n'},
        {"a.csv": 'a,b\n1,"lone\rreturn"\n'},
        {"a.csv": "a,b\n \t\n"},
        {"a.csv": "\n" * 40_000 + "a,b\n1,2\n", "b.csv": "a,b\n"},
        {"a.csv": "a,b\nb,a\n", "b.csv": "b,a\na,b\n"},
        {"a.csv": "a,_path\n1,2\n"},
        {"a=1/part.csv": "a,b\n2,3\n"},
        {"a.csv": ""},
    ],
    ids=[
        "break",
        "return",
        "blank",
        "late header",
        "two headers",
        "reserved",
        "folder",
        "empty",
    ],
)
def test_single_line_layout_detection_rejects_unsupported_files(spark, tmp_path, files):
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert (
        csv_files.detect_single_line_layout(
            session_with_split_size(spark, 30_000), str(tmp_path)
        )
        is None
    )


def test_unclosed_quote_raises_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_OPEN_BYTES", 5_000)
    long_field_rows = [[str(i), "x\n" * 2_000, "y"] for i in range(3)]
    (tmp_path / "a.csv").write_text(to_csv(long_field_rows))
    assert (
        read_agents_in_order(session_with_split_size(spark, 1_000), tmp_path)
        == long_field_rows
    )
    # This file is intentionally malformed.
    (tmp_path / "b.csv").write_text(to_csv([]) + '1,"open\n' + "2,a,b\n" * 2_000)
    with pytest.raises(ValueError, match=r"before byte 1000 of .*b\.csv is not closed"):
        read_agents_in_order(session_with_split_size(spark, 1_000), tmp_path)


@pytest.mark.parametrize(
    ("form", "size"), [("json", 90_000), ("json", 10**8), ("orc", 20_000)]
)
def test_report_from_inputs_without_row_ids_matches_parquet(
    spark, typical_dir, tmp_path, form, size
):
    rows = sorted(read_table_rows(typical_dir, "agents"), key=lambda row: row["row_id"])
    agents_pdf = pd.DataFrame(rows)[TABLE_SCHEMAS["agents"].names[2:-1]]
    for name, part in (("a", agents_pdf[:3_000]), ("b", agents_pdf[3_000:])):
        if form == "json":
            part.to_json(tmp_path / name, orient="records", lines=True)
        else:
            orc_options = {"stripe_size": 4_096, "batch_size": 200}
            orc.write_table(
                pa.table(part.to_dict("list")), str(tmp_path / name), **orc_options
            )
    session = session_with_split_size(spark, size)
    agents = read_extract(session, Source(str(tmp_path), form), "agents")
    # Row order must stay stable even if the split boundaries change afterwards.
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (row_id, *row)
        for row_id, row in enumerate(agents_pdf.itertuples(index=False), start=1)
    ]
    assert_same_rows(agents.select("row_id", *agents_pdf.columns), expected)
    parquet_extracts = read_extract_tables(session, typical_dir)
    assert_same_rows(
        current_report(parquet_extracts._replace(agents=agents)),
        current_report(parquet_extracts),
    )


def test_wide_directory_tree_is_listed_in_parallel(spark, tmp_path):
    paths = [f"uploads/2024/{request_id}/fees.xlsx" for request_id in range(400)]
    paths += ["top.XLSX", "uploads/2024/7/a/b/_deep 100%.xlsx"]
    for path in (tmp_path / name for name in [*paths, "uploads/notes.txt"]):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    (tmp_path / "empty.xlsx").mkdir()
    listing = list_files(spark, str(tmp_path), ".xlsx")
    assert_same_rows(listing.select("path"), [(path,) for path in paths])
    with storage.workspace(spark) as stage:
        widest_level = list(list_entries_by_depth(spark, str(tmp_path), stage))[3]
        row_counts = [
            count
            for _, count in widest_level.groupBy("_metadata.file_name")
            .count()
            .collect()
        ]
    assert sum(row_counts) == 401 and max(row_counts) < 0.4 * 401


@given(
    st.lists(
        st.sampled_from(
            ["a", "a.1", "a.2", "a.1.1", None, "Unnamed: 0", "Unnamed: 1.1"]
        )
    )
)
def test_headers_are_deduplicated_left_to_right_with_blanks_last(cells):
    assert read_first_sheet(build_workbook([*cells[:25], "z"]))[
        0
    ] == deduplicate_headers([*cells[:25], "z"])


@pytest.mark.parametrize(
    ("cells", "headers"),
    [
        (["a", "a", "a.1"], ["a", "a.2", "a.1"]),
        ([None, "Unnamed: 0"], ["Unnamed: 0.1", "Unnamed: 0"]),
    ],
)
def test_duplicate_headers_get_lowest_unused_suffix(cells, headers):
    assert read_first_sheet(build_workbook(cells))[0] == headers
