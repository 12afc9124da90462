"""Tests for the side outputs of workbook jobs: rejects, manifests and report files."""

import os
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.jobs import workbooks as jobs
from rollbook.jobs.uploads import UploadedReports
from rollbook.operators.sheets import select_columns_by_header, summarize_sheets
from rollbook.sources.workbooks import CHUNK_CELLS, read_sheets
from rollbook.sources.xlsx import read_first_sheet
from tests.handmade_xlsx import build_workbook, workbook_from_xml
from tests.support import assert_same_rows, fail_on_commit, table, write_tables

AGENTS = build_workbook(
    ["Banner ID", "Agent_Code_Agency_Assisting_Application"], ["1", "D1"]
)
FEES = build_workbook(["Student ID", "Original Transaction Value"])


def create_workbooks_df(spark, *contents):
    rows = [{"kind": "applications", "file_bytes": content} for content in contents]
    return table(spark, "workbooks", rows)


def rejects(spark, location):
    return dict(
        spark.read.parquet(f"{location}/rejects")
        .select("workbook_id", "error")
        .collect()
    )


def test_row_numbers_are_contiguous_across_sheet_chunks(spark):
    row_count = CHUNK_CELLS + 7
    content = build_workbook(["n"], *([str(n)] for n in range(1, row_count + 1)))
    sheets_df = read_sheets(
        create_workbooks_df(spark, content).select("workbook_id", "file_bytes")
    )
    assert sheets_df.count() == 2
    assert_same_rows(summarize_sheets(sheets_df), [(1, None, ["n"], row_count)])
    expected = [(1, n, str(n)) for n in range(1, row_count + 1)]
    assert_same_rows(select_columns_by_header(sheets_df, {"n": ["n"]}), expected)


def test_reads_sparse_sheet_with_maximum_dimensions(spark):
    sheet_xml = '<row><c><v>7</v></c></row><row r="1048576"><c r="XFD1048576"><v>1</v></c></row>'
    workbooks_df = create_workbooks_df(spark, workbook_from_xml(sheet_xml)).select(
        "workbook_id", "file_bytes"
    )
    rows_df = select_columns_by_header(
        read_sheets(workbooks_df), {"first": ["7"], "last": ["Unnamed: 16383"]}
    )
    counts_df = rows_df.groupBy("first", "last").count()
    assert_same_rows(counts_df, [(None, None, 1_048_574), (None, "1", 1)])


def test_strict_load_records_rejection_reasons(spark, tmp_path):
    workbooks_df = create_workbooks_df(
        spark,
        build_workbook(["C", "B", "A"], ["3", "2", "1"]),
        build_workbook(["B"]),
        b"",
    )
    required_headers = {"student_id": "A", "b": "B", "c": "C"}
    loaded_df = jobs.load_workbooks(
        workbooks_df, "applications", required_headers, str(tmp_path), strict=True
    )
    assert_same_rows(loaded_df, [(1, 1, 1, "2", "3")])
    assert rejects(spark, tmp_path / "applications") == {
        2: "missing columns: A, C",
        3: "unreadable: the file has no bytes",
    }


def test_exact_rename_reports_header_collision(spark, tmp_path):
    workbooks_df = create_workbooks_df(
        spark,
        build_workbook(["old", " new"], ["1", "2"]),
        build_workbook(["old "], ["3"]),
    )
    cells_df = jobs.publish_renamed_cells(
        workbooks_df, "applications", {"old": "new"}, str(tmp_path)
    )
    assert_same_rows(cells_df, [(2, 1, 1, "new", "3")])
    assert rejects(spark, tmp_path / "renamed_cells") == {1: "clashing headers: new"}


def test_unified_load_skips_loaded_workbooks_and_retries_uncommitted(spark, tmp_path):
    first, changed, second = (
        build_workbook(["ID"], [student_id]) for student_id in "123"
    )
    unified_table = jobs.UnifiedApplicationsTable(spark, str(tmp_path))
    unified_table.load(create_workbooks_df(spark, first))
    with fail_on_commit("loaded/_commits"), pytest.raises(InterruptedError):
        unified_table.load(create_workbooks_df(spark, changed, second, None))
    for _ in range(2):
        unified_table.load(create_workbooks_df(spark, changed, second, None))
        assert_same_rows(
            unified_table.rows.read().select("workbook_id", "student_id"),
            [(1, 1), (2, 3)],
        )
    assert [reject.workbook_id for reject in unified_table.rejects().collect()] == [3]


def test_uploads_command_exports_one_workbook_per_valid_request(spark, tmp_path):
    files = {
        "1/applications/z first.xlsx": build_workbook(["ID"], ["9"]),
        "1/applications/_resent.XLSX": build_workbook(
            ["ID", "AGENCY CODE"], ["1"], [], ["2", "B2"]
        ),
        "2/applications.xlsx": build_workbook(["ID"]),
        "3/applications.xlsx": b"",
        **{f"{request_id}/agents.xlsx": AGENTS for request_id in "1234"},
        **{f"{request_id}/fees.xlsx": FEES for request_id in "1234"},
    }
    for mtime, (name, content) in enumerate(files.items(), start=1):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    write_tables(tmp_path, report_requests=[{"request_id": 1, "uni_id": "U/1"}])
    requests_arg = f"--requests={tmp_path}/report_requests.parquet"
    assert (
        cli.main(
            ["uploads", f"--folder={tmp_path}/in", requests_arg, f"--output={tmp_path}"]
        )
        == 0
    )

    reports_dir = tmp_path / "request_reports"
    store = UploadedReports(spark, str(reports_dir))
    manifest = store.manifest.read().orderBy("request_id").collect()
    assert [(entry.uni_id, entry.data_rows) for entry in manifest] == [
        ("U/1", 3),
        ("", 0),
    ]
    assert manifest[0].path == f"{reports_dir}/1/final_enrolment_report.xlsx"
    sheets = [read_first_sheet(Path(entry.path).read_bytes()) for entry in manifest]
    assert [len(headers) for headers, _ in sheets] == [35, 35]
    assert [[row[0] for row in rows] for _, rows in sheets] == [["D1", "--", "B2"], []]
    assert_same_rows(
        store.rejects.read().select("request_id", "status"),
        [(3, "unreadable_workbook"), (4, "missing_workbook")],
    )
