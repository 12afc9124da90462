"""Tests for upload report layouts, audits and archives, checked against single-request reports."""

import json
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook import cli
from rollbook.jobs.uploads import ReportArchive, UploadedReports
from rollbook.jobs.workbooks import UnifiedApplicationsTable
from rollbook.plans.layouts import LAYOUTS
from rollbook.queries import reports_sql, uploads
from rollbook.schemas import DIALECTS, HEADERS, KINDS
from rollbook.sources.workbooks import read_workbook_folder
from rollbook.sources.xlsx import read_first_sheet
from tests.handmade_xlsx import build_workbook
from tests.support import (
    assert_same_rows,
    fail_on_commit,
    list_files,
    run_sql,
    table,
    write_tables,
)
from tests.test_reports import (
    rows_to_workbook,
    write_example_workbooks,
    read_exported_sheet,
)
from tests.test_workbook_jobs import AGENTS, FEES
from tests.test_workbook_queries import (
    ROWS_PER_WORKBOOK,
    exact_header_candidates,
    records,
    expected_request_statuses,
)
from tests.test_workbook_queries import uploads as uploaded_sheets
from tests.worked_example import TABLES


def run_single_request_report(
    folder, sheets, dialect, sql, placeholder=None, **fee_overrides
):
    """Run a report's SQL on the three sheets of a single request and return the rows."""
    headers = HEADERS | {"applications": DIALECTS[dialect]}
    rows = {
        kind: list(
            records([sheets[kind]], exact_header_candidates(headers[kind]), placeholder)
        )
        for kind in KINDS
    }
    rows["fees"] = [row | fee_overrides for row in rows["fees"]]
    return run_sql(write_tables(folder, **rows), sql).to_pylist()


def get_accepted_requests(data_dir):
    return [
        (request_id, sheets)
        for request_id, status, _, sheets in expected_request_statuses(data_dir)
        if status == "ok"
    ]


def has_missing_headers(sheet, *headers):
    return bool(set(headers) - set(sheet.headers))


def upload(request_id, kind, content, **extra_fields):
    return {
        "request_id": request_id,
        "kind": kind,
        "file_bytes": content,
        **extra_fields,
    }


def make_valid_uploads(request_id, *student_ids):
    applications = build_workbook(["ID"], *([student_id] for student_id in student_ids))
    return [
        upload(request_id, *args) for args in zip(KINDS, (applications, AGENTS, FEES))
    ]


def test_report_layout_matches_request_dialect(spark, data_dir, tmp_path):
    queries_by_layout = {
        "current": (reports_sql.CURRENT_REPORT, "--"),
        "previous": (reports_sql.PREVIOUS_REPORT, "--"),
        "cohort": (reports_sql.COHORT_REPORT, None),
        "detail": (
            f"SELECT * EXCLUDE (request_id) FROM ({reports_sql.DETAIL_REPORT})",
            None,
        ),
    }
    expected = []
    for request_id, sheets in get_accepted_requests(data_dir):
        actual_headers = set(sheets["applications"].headers)
        header_sets = {
            name: set(headers.values()) for name, headers in DIALECTS.items()
        }
        layout = max(
            header_sets,
            key=lambda name: len(actual_headers & header_sets[name])
            / len(actual_headers | header_sets[name]),
        )
        required_headers = HEADERS | {"applications": DIALECTS[layout]}
        if layout == "cohort" and any(
            has_missing_headers(sheets[kind], *required_headers[kind].values())
            for kind in KINDS
        ):
            continue
        if layout == "detail" and has_missing_headers(
            sheets["fees"], "Enrolment Status"
        ):
            continue
        for row in run_single_request_report(
            tmp_path, sheets, layout, *queries_by_layout[layout]
        ):
            row_id, *cells = row.values()
            cell_strings = [None if cell is None else str(cell) for cell in cells]
            expected.append((request_id, row_id, layout, cell_strings))

    lines = sorted(uploads.report_layout_by_dialect(spark, data_dir).collect())
    assert_same_rows(
        [(line.request_id, line.layout, line.cells) for line in lines],
        [(request_id, layout, cells) for request_id, _, layout, cells in expected],
    )
    sorted_expected = sorted(expected, key=lambda line: line[:2])
    assert [line.cells[:8] for line in lines] == [
        cells[:8] for *_, cells in sorted_expected
    ]
    row_counts = Counter(line.request_id for line in lines)
    assert [line.line_no - 1 for line in lines] == [
        n for key in row_counts for n in range(row_counts[key])
    ]


def test_mapped_reports_handle_missing_columns(spark, typical_dir, tmp_path):
    expected = []
    for request_id, sheets in get_accepted_requests(typical_dir):
        applications, agents, fees = (sheets[kind] for kind in KINDS)
        has_agency = not has_missing_headers(applications, "Agency Code (Banner)")
        if (
            has_missing_headers(
                applications, "APPLICATION DATE", "DECISION DATE", "DOMICILE DESC"
            )
            or has_missing_headers(applications, "LEVL_CODE", "OnCampus")
            or has_missing_headers(
                fees, "Fee Type(T)", "Sponsor Code", "Sponsor Code(T)", "Programme"
            )
            or (
                has_agency
                and has_missing_headers(
                    agents, "Agent_Code_Agency_Assisting_Application"
                )
            )
        ):
            continue
        overrides = {} if has_agency else {"agent_code": None}
        overrides |= (
            {"agent_name": ""}
            if has_missing_headers(applications, "Agency Name (Banner)")
            else {}
        )
        if has_missing_headers(applications, "PROGRAM"):
            overrides |= {"pres_sessional_course": "--", "summer_school": "--"}
        fee_overrides = (
            {"enrolment_status": "EN"}
            if has_missing_headers(fees, "Enrolment Status")
            else {}
        )
        for row in run_single_request_report(
            tmp_path, sheets, "previous", reports_sql.LIBRARY_REPORT, **fee_overrides
        ):
            row_id, *cells = (row | overrides).values()
            expected.append((request_id, row_id % ROWS_PER_WORKBOOK, *cells))
    assert expected
    assert_same_rows(uploads.report_mapped_uploads(spark, typical_dir), expected)


def test_audit_computes_metrics_per_request(spark, data_dir, tmp_path):
    expected = []
    for request_id, status, _, sheets in expected_request_statuses(data_dir):
        metrics = [None] * 11
        if status == "ok":
            stages = run_single_request_report(
                tmp_path, sheets, "current", reports_sql.STAGE_COUNTS, "--"
            )
            rows = run_single_request_report(
                tmp_path, sheets, "current", reports_sql.CURRENT_REPORT, "--"
            )
            columns = ("agent_code", "agent_source", "agent_name")
            populated_counts = [
                sum(row[column] != "--" for row in rows) for column in columns
            ]
            fill_rates = [100 * count / max(len(rows), 1) for count in populated_counts]
            metrics = [
                *(stage["row_count"] for stage in stages),
                *populated_counts,
                *fill_rates,
            ]
        expected.append((request_id, status, *metrics))
    assert_same_rows(
        uploads.upload_audit(spark, data_dir).drop("uni_id", "intake_id"), expected
    )


def test_archive_has_one_version_per_valid_upload_set(spark, typical_dir, tmp_path):
    header_lists = (["ID"], ["Banner ID"], ["Student ID", "Original Transaction Value"])
    required_headers = dict(zip(KINDS, header_lists))
    expected = []
    latest_sheets = {}
    versions = Counter()
    for sheet in sorted(
        candidate
        for candidate in uploaded_sheets(typical_dir)
        if candidate.kind in KINDS
    ):
        sheets = latest_sheets.setdefault(sheet.request_id, {})
        sheets[sheet.kind] = sheet
        if (
            sum(
                bool(s.headers)
                and not has_missing_headers(s, *required_headers[s.kind])
                for s in sheets.values()
            )
            == 3
        ):
            versions[sheet.request_id] += 1
            rows = run_single_request_report(
                tmp_path, sheets, "current", reports_sql.CURRENT_REPORT, "--"
            )
            expected.append(
                (
                    sheet.request_id,
                    versions[sheet.request_id],
                    *(sheets[kind].workbook_id for kind in KINDS),
                    len(rows),
                    sum(row["agent_code"] != "--" for row in rows),
                    sum(row["commissionable_amount"] for row in rows),
                )
            )
    archive_df = uploads.report_archive(spark, typical_dir)
    assert_same_rows(archive_df.drop("uni_id", "intake_id", "path"), expected)
    for version in archive_df.collect():
        headers, rows = read_first_sheet(
            Path(version.path.removeprefix("file:")).read_bytes()
        )
        assert (len(headers), len(rows)) == (35, version.report_rows)


def test_interrupted_or_repeated_run_adds_no_duplicate_versions(spark, tmp_path):
    reuploads = [
        upload(1, "fees", b""),
        upload(1, "fees", FEES),
        *make_valid_uploads(1, "5", "6")[:1],
    ]
    workbooks_df = table(
        spark,
        "workbooks",
        [*make_valid_uploads(1), upload(2, "agents", AGENTS), *reuploads],
    )
    archive = ReportArchive(spark, str(tmp_path))
    requests_df = table(spark, "report_requests", [])
    archive.add(workbooks_df.filter("workbook_id <= 5"), requests_df)
    first_report_path = tmp_path / "1/1/final_enrolment_report.xlsx"
    original_mtime = first_report_path.stat().st_mtime_ns
    with fail_on_commit("held/_commits"), pytest.raises(InterruptedError):
        archive.add(workbooks_df.filter("workbook_id > 5"), requests_df)
    archive.add(workbooks_df, requests_df)
    versions_df = archive.manifest.read().select(
        "version", "fees_workbook_id", "report_rows"
    )
    assert_same_rows(versions_df, [(1, 3, 0), (2, 6, 0), (3, 6, 2)])
    assert first_report_path.stat().st_mtime_ns == original_mtime
    assert sum(path.endswith(".xlsx") for path in list_files(tmp_path)) == 3
    assert_same_rows(
        archive.statuses.read(),
        [(1, "ok", None), (2, "missing_workbook", "applications")],
    )


def test_publish_overwrites_only_requests_in_current_batch(spark, tmp_path):
    store = UploadedReports(spark, str(tmp_path))
    requests_df = table(spark, "report_requests", [])
    for rows in (
        [
            *make_valid_uploads(1, "1"),
            *make_valid_uploads(2, "2"),
            *make_valid_uploads(3)[:2],
        ],
        [*make_valid_uploads(2, "7", "8"), *make_valid_uploads(3)],
    ):
        store.publish(
            table(spark, "workbooks", rows),
            requests_df,
            {"current": LAYOUTS["current"]},
        )
    row_counts = [(1, 1), (2, 2), (3, 0)]
    assert_same_rows(
        store.manifest.read().select("request_id", "data_rows"), row_counts
    )
    assert_same_rows(store.audit.read().select("request_id", "report_rows"), row_counts)
    assert [
        (request_id, len(read_exported_sheet(tmp_path / str(request_id))[1]))
        for request_id, _ in row_counts
    ] == row_counts
    assert_same_rows(store.rows("current").select("applicant_no"), [(1,), (7,), (8,)])
    assert store.rejects.read().isEmpty()


@pytest.mark.parametrize(
    ("layout", "dialect"), [("mapped", "previous"), ("cohort", "cohort")]
)
def test_uploads_and_report_commands_export_same_workbook(
    spark, tmp_path, layout, dialect
):
    for request_id in "12":
        (tmp_path / "in" / request_id).mkdir(parents=True)
        sources = write_example_workbooks(
            tmp_path / "in" / request_id, applications=DIALECTS[dialect]
        )
    incomplete_headers = {
        column: header
        for column, header in HEADERS["fees"].items()
        if column != "program_code"
    }
    (tmp_path / "in/1/fees.xlsx").write_bytes(
        rows_to_workbook(TABLES["fees"], incomplete_headers)
    )
    (tmp_path / "map.json").write_text(
        json.dumps({"AGENT_CODE": "Via", "Agent Code": "Via"})
    )
    options = [
        f"--layout={layout}",
        f"--header-map={tmp_path}/map.json",
        f"--output={tmp_path}",
    ]
    assert cli.main(["uploads", f"--folder={tmp_path}/in", *options]) == 0
    assert cli.main(["report", *map("--{}={}".format, KINDS, sources), *options]) == 0

    headers, rows = read_exported_sheet(tmp_path / "request_reports/2")
    assert (headers, rows) == read_exported_sheet(tmp_path / "final_reports")
    assert headers[0] == "Via" and DIALECTS[dialect]["program_code"] in headers
    rejects_df = UploadedReports(spark, f"{tmp_path}/request_reports").rejects.read()
    assert_same_rows(
        rejects_df.select("request_id", "missing_headers"), [(1, ["Programme"])]
    )


def test_files_are_loaded_once_regardless_of_arrival_order(spark, tmp_path):
    def write_and_load(**files):
        for name, (student_id, mtime) in files.items():
            path = tmp_path / f"in/1/applications/{name}.xlsx"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(build_workbook(["ID"], [student_id]))
            os.utime(path, (mtime, mtime))
        unified_table.load(read_workbook_folder(spark, f"{tmp_path}/in"))
        return (
            unified_table.rows.read()
            .agg(F.sort_array(F.collect_list("student_id")))
            .first()[0]
        )

    unified_table = UnifiedApplicationsTable(spark, f"{tmp_path}/table")
    assert write_and_load(a=("11", 200), b=("22", 300)) == [11, 22]
    assert write_and_load(earlier=("33", 100), b=("44", 400)) == [11, 22, 33, 44]


def test_late_file_with_old_mtime_creates_exactly_one_version(spark, tmp_path):
    def write_and_archive(**files):
        for name, (content, mtime) in files.items():
            path = tmp_path / f"in/1/{name}.xlsx"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
            os.utime(path, (mtime, mtime))
        archive.add(read_workbook_folder(spark, f"{tmp_path}/in"), requests_df)
        return archive.manifest.read().count(), archive.statuses.read().first().status

    archive = ReportArchive(spark, f"{tmp_path}/out")
    requests_df = table(spark, "report_requests", [])
    initial_files = {
        "applications": (build_workbook(["ID"], ["1"]), 300),
        "agents": (AGENTS, 400),
    }
    assert write_and_archive(**initial_files, agents_draft=(b"", 200)) == (
        0,
        "missing_workbook",
    )
    assert write_and_archive(fees=(FEES, 100)) == (1, "ok")
    assert write_and_archive() == (1, "ok")
