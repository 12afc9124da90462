"""Test workbook queries against reference implementations over independently parsed sheets."""

from collections import namedtuple
from fractions import Fraction
from functools import cache

import pytest

from rollbook.queries import reports_sql, steps_sql, streams, workbooks
from rollbook.queries import uploads as uploaded
from rollbook.schemas import CELL_TYPES, CELLS, DIALECTS, HEADERS, KINDS
from tests.plain_xlsx import read_sheet
from tests.support import (
    assert_same_rows,
    normalize_header,
    run_sql,
    read_table_rows,
    write_tables,
)

Sheet = namedtuple("Sheet", "workbook_id request_id kind headers rows")
ROWS_PER_WORKBOOK = 1_000_000


@cache
def uploads(data_dir):
    """Return a Sheet for each uploaded workbook; headers and rows are None if it is unreadable."""
    return [
        Sheet(row["workbook_id"], row["request_id"], row["kind"], *sheet)
        for row in read_table_rows(data_dir, "workbooks")
        for sheet in [read_sheet(row["file_bytes"]) or (None, None)]
    ]


def get_readable_sheets(data_dir, kind=None):
    return [
        s for s in uploads(data_dir) if s.headers is not None and kind in (None, s.kind)
    ]


def get_sheet_columns(sheet):
    return [
        [name.strip(), [row[i] for row in sheet.rows]]
        for i, name in enumerate(sheet.headers)
    ]


def cells(sheet, columns):
    return [
        (sheet.workbook_id, row_no, column_no, header, value)
        for column_no, (header, values) in enumerate(columns, start=1)
        for row_no, value in enumerate(values, start=1)
    ]


def records(sheets, candidates, placeholder=None):
    """Yield sheet rows as extract records, encoding the workbook ID and row number in `row_id`."""
    for sheet in sheets:
        for row_no, row in enumerate(sheet.rows, start=1):
            by_header = dict(zip(sheet.headers, row))
            record = {"row_id": sheet.workbook_id * ROWS_PER_WORKBOOK + row_no}
            for column, headers in candidates.items():
                matches = [
                    by_header[header] for header in headers if header in by_header
                ]
                record[column] = [
                    *matches,
                    None if column in CELL_TYPES else placeholder,
                ][0]
            yield record | {"request_id": sheet.request_id}


def exact_header_candidates(headers):
    return {column: [header] for column, header in headers.items()}


def all_dialect_header_candidates():
    return {
        column: [headers[column] for headers in DIALECTS.values() if column in headers]
        for column in CELLS["applications"]
    }


def with_row_number_sql(columns, source_sql):
    key_columns = f"row_id // {ROWS_PER_WORKBOOK}, row_id % {ROWS_PER_WORKBOOK}"
    return f"SELECT {key_columns}, {', '.join(columns)} FROM ({source_sql})"


def expected_request_statuses(data_dir):
    """Yield each request's ID, status, failing workbook kind and latest workbook per kind."""
    required_headers = {
        "applications": {"ID"},
        "agents": {"Banner ID"},
        "fees": {"Student ID", "Original Transaction Value"},
    }
    latest_by_request = {}
    for sheet in sorted(uploads(data_dir)):
        latest_by_request.setdefault(sheet.request_id, {})[sheet.kind] = sheet
    checks = {
        "missing_workbook": lambda sheets, kind: kind not in sheets,
        "unreadable_workbook": lambda sheets, kind: sheets[kind].headers is None,
        "missing_column": lambda sheets, kind: required_headers[kind]
        - set(sheets[kind].headers),
    }
    for request_id, sheets in latest_by_request.items():
        failures = (
            (name, kind)
            for name in checks
            for kind in KINDS
            if checks[name](sheets, kind)
        )
        yield request_id, *next(failures, ("ok", None)), sheets


def expected_upload_reports(data_dir, tmp_dir, columns, **candidates):
    candidates = {
        kind: exact_header_candidates(HEADERS[kind]) for kind in KINDS
    } | candidates
    accepted = [
        sheets
        for _, status, _, sheets in expected_request_statuses(data_dir)
        if status == "ok"
    ]
    assert accepted
    tables = {
        kind: records([sheets[kind] for sheets in accepted], candidates[kind], "--")
        for kind in KINDS
    }
    write_tables(
        tmp_dir, report_requests=read_table_rows(data_dir, "report_requests"), **tables
    )
    key_columns = f"request_id, row_id % {ROWS_PER_WORKBOOK}"
    return run_sql(
        tmp_dir, f"SELECT {key_columns}, {columns} FROM ({reports_sql.REQUEST_REPORTS})"
    )


def test_reads_all_cells(spark, data_dir):
    expected = [
        cell
        for s in get_readable_sheets(data_dir)
        for cell in cells(s, zip(s.headers, zip(*s.rows)))
    ]
    assert_same_rows(workbooks.read_workbooks(spark, data_dir), expected)


def test_header_audit_reports_exact_and_near_matches(spark, data_dir):
    expected = []
    for sheet in get_readable_sheets(data_dir):
        for expected_header in HEADERS.get(sheet.kind, {}).values():
            near_matches = [
                header
                for header in sheet.headers
                if normalize_header(header) == normalize_header(expected_header)
            ]
            if expected_header in sheet.headers:
                audit_result = True, sheet.headers.index(expected_header) + 1, None
            else:
                audit_result = False, None, near_matches[0] if near_matches else None
            expected.append(
                (sheet.workbook_id, expected_header, sheet.kind, *audit_result)
            )
    assert_same_rows(workbooks.header_audit(spark, data_dir), expected)


def test_detects_header_dialect(spark, data_dir):
    dialects = {name: set(headers.values()) for name, headers in DIALECTS.items()}
    expected = []
    for sheet in get_readable_sheets(data_dir, "applications"):
        actual = set(sheet.headers)
        jaccard_scores = {
            name: Fraction(len(actual & reference), len(actual | reference))
            for name, reference in dialects.items()
        }
        best_dialect = (
            max(jaccard_scores, key=jaccard_scores.get)
            if any(jaccard_scores.values())
            else "unknown"
        )
        reference = dialects.get(best_dialect, set())
        expected.append(
            (
                sheet.workbook_id,
                best_dialect,
                len(actual & reference),
                len(reference - actual),
                len(actual - reference),
            )
        )
    assert_same_rows(workbooks.detect_header_dialect(spark, data_dir), expected)


def test_counts_enrolled_rows(spark, data_dir):
    expected = []
    for sheet in get_readable_sheets(data_dir, "fees"):
        has_status = "Enrolment Status" in sheet.headers
        row_count = len(sheet.rows)
        statuses = [
            dict(zip(sheet.headers, row)).get("Enrolment Status") for row in sheet.rows
        ]
        enrolled_count = statuses.count("EN")
        expected.append(
            (
                sheet.workbook_id,
                row_count,
                has_status,
                enrolled_count,
                enrolled_count if has_status else row_count,
            )
        )
    assert_same_rows(workbooks.filter_enrolled(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "kind", "placeholder"),
    [
        (workbooks.select_columns, "fees", None),
        (workbooks.add_missing_columns, "agents", "--"),
    ],
)
def test_selects_expected_columns(spark, data_dir, query, kind, placeholder):
    expected = [
        (
            *divmod(row["row_id"], ROWS_PER_WORKBOOK),
            *(row[column] for column in CELLS[kind]),
        )
        for row in records(
            get_readable_sheets(data_dir, kind),
            exact_header_candidates(HEADERS[kind]),
            placeholder,
        )
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_load_applications_tolerates_missing_columns(spark, data_dir, tmp_path):
    candidates = exact_header_candidates(DIALECTS["current"])
    write_tables(
        tmp_path,
        applications=records(
            get_readable_sheets(data_dir, "applications"), candidates, "--"
        ),
    )
    expected = run_sql(
        tmp_path, with_row_number_sql(candidates, steps_sql.classify_applications())
    )
    assert_same_rows(workbooks.load_applications(spark, data_dir), expected)


def test_load_agents_strict_requires_all_columns(spark, data_dir, tmp_path):
    required_headers = HEADERS["agents"]
    valid_sheets = [
        s
        for s in get_readable_sheets(data_dir, "agents")
        if set(required_headers.values()) <= set(s.headers)
    ]
    write_tables(
        tmp_path,
        agents=records(valid_sheets, exact_header_candidates(required_headers)),
    )
    typed_sql = (
        f"SELECT * REPLACE ({steps_sql.ZERO_FILLED_ID} AS student_id) FROM agents"
    )
    expected = run_sql(tmp_path, with_row_number_sql(required_headers, typed_sql))
    assert_same_rows(workbooks.load_agents_strict(spark, data_dir), expected)


def test_unifies_dialects(spark, data_dir, tmp_path):
    candidates = all_dialect_header_candidates()
    write_tables(
        tmp_path,
        applications=records(get_readable_sheets(data_dir, "applications"), candidates),
    )
    expected = run_sql(
        tmp_path,
        with_row_number_sql(
            ["request_id", *candidates], steps_sql.classify_applications()
        ),
    )
    assert_same_rows(workbooks.unify_dialects(spark, data_dir), expected)


def test_rename_exact_rejects_header_collisions(spark, data_dir):
    expected = []
    for sheet in get_readable_sheets(data_dir, "applications"):
        renamed = [
            (workbooks.REPORT_HEADERS.get(h, h), values)
            for h, values in get_sheet_columns(sheet)
        ]
        if len(dict(renamed)) == len(renamed):
            expected += cells(sheet, renamed)
    assert_same_rows(workbooks.rename_exact(spark, data_dir), expected)


def test_rename_keeps_existing_target_columns(spark, data_dir):
    rename_map = workbooks.REPORT_HEADERS
    expected = []
    for sheet in get_readable_sheets(data_dir, "applications"):
        columns = get_sheet_columns(sheet)
        renamed = [
            (rename_map.get(h, h), v)
            for h, v in columns
            if rename_map.get(h) not in dict(columns)
        ]
        expected += cells(sheet, renamed)
    assert_same_rows(workbooks.rename_keep_target(spark, data_dir), expected)


def test_rename_coalesces_target_and_source_columns(spark, data_dir):
    expected = []
    for sheet in get_readable_sheets(data_dir, "applications"):
        columns = dict(enumerate(get_sheet_columns(sheet)))
        for source, target in workbooks.MERGED_REPORT_HEADERS.items():
            last_index = {
                normalize_header(header): index
                for index, (header, _) in columns.items()
            }
            indices = [
                last_index[key]
                for key in (normalize_header(target), normalize_header(source))
                if key in last_index
            ]
            if not indices:
                continue
            values = columns[indices[0]][1]
            if indices[0] != indices[-1]:
                pairs = zip(values, columns.pop(indices[-1])[1])
                values = [
                    fallback if (value or "").strip() in ("", "--") else value
                    for value, fallback in pairs
                ]
            columns[indices[0]] = target, values
        expected += cells(sheet, columns.values())
    assert_same_rows(workbooks.rename_coalesce(spark, data_dir), expected)


def test_columns_fall_back_per_workbook(spark, data_dir):
    expected = [
        (
            *divmod(row["row_id"], ROWS_PER_WORKBOOK),
            row["country_of_domicile"],
            row["residency_description"],
            {"PC": "PGT", "PR": "PGR"}.get(row["level"], row["level"]),
        )
        for row in records(
            get_readable_sheets(data_dir, "applications"), workbooks.FALLBACK_HEADERS
        )
    ]
    assert_same_rows(workbooks.column_fallback(spark, data_dir), expected)


def test_validates_requests(spark, data_dir):
    request_metadata = {
        row["request_id"]: (row["uni_id"] or "", row["intake_id"] or "")
        for row in read_table_rows(data_dir, "report_requests")
    }
    expected = [
        (request_id, *request_metadata.get(request_id, ("", "")), status, kind)
        for request_id, status, kind, _ in expected_request_statuses(data_dir)
    ]
    assert_same_rows(workbooks.validate_requests(spark, data_dir), expected)


def test_builds_reports_from_uploads(spark, data_dir, tmp_path):
    expected = expected_upload_reports(
        data_dir, tmp_path, "* EXCLUDE (row_id, request_id)"
    )
    assert_same_rows(uploaded.report_from_workbooks(spark, data_dir), expected)


def test_builds_reports_from_legacy_dialects(spark, odd_dir, tmp_path):
    columns = "* EXCLUDE (row_id, request_id)"
    expected = expected_upload_reports(
        odd_dir, tmp_path, columns, applications=all_dialect_header_candidates()
    )
    assert_same_rows(uploaded.report_any_dialect(spark, odd_dir), expected)


def test_streaming_reports_match_batch_reports(spark, data_dir, tmp_path):
    expected = expected_upload_reports(
        data_dir, tmp_path, f"uni_id, intake_id, {reports_sql.KEY_METRIC_COLUMNS}"
    )
    assert_same_rows(streams.stream_report_requests(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        workbooks.read_workbooks,
        workbooks.header_audit,
        workbooks.unify_dialects,
        workbooks.rename_coalesce,
        uploaded.report_from_workbooks,
        uploaded.report_layout_by_dialect,
        uploaded.report_archive,
        streams.stream_report_requests,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
