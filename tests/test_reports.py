"""Tests for report rules against the worked example, and for report job outputs."""

import json
import random
from datetime import date
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from rollbook import cli
from rollbook.jobs import reports as jobs
from rollbook.jobs.quality import publish_quarantine
from rollbook.plans import audits, commission, fees, reports
from rollbook.queries import reports_sql
from rollbook.rules import Rules
from rollbook.schemas import CELLS, DIALECTS, HEADERS, KINDS
from rollbook.sinks.publish import publish_extract
from rollbook.sources.extracts import Source, Sources, read_extracts
from rollbook.sources.tables import extract_sources, read_extract_tables, read_table
from rollbook.sources.xlsx import read_first_sheet
from tests.handmade_xlsx import build_workbook
from tests.support import (
    assert_same_rows,
    make_extracts,
    make_fee_row,
    list_files,
    run_sql,
    write_tables,
)
from tests.usage import workbook_memory
from tests.worked_example import CHECKED_COLUMNS, EXPECTED_CURRENT_REPORT, TABLES


@pytest.fixture(scope="module")
def example(spark):
    return make_extracts(spark, **TABLES)


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return extract_sources(write_tables(tmp_path_factory.mktemp("example"), **TABLES))


def rows_to_workbook(rows, headers):
    return build_workbook(
        list(headers.values()),
        *([row.get(column) for column in headers] for row in rows),
    )


def write_example_workbooks(folder, **headers):
    """Write the worked example as three XLSX files and return their paths."""
    for kind in KINDS:
        (folder / f"{kind}.xlsx").write_bytes(
            rows_to_workbook(TABLES[kind], (HEADERS | headers)[kind])
        )
    return Sources(*(f"{folder}/{kind}.xlsx" for kind in KINDS))


def read_exported_sheet(location, name="final_enrolment_report"):
    return read_first_sheet(Path(location, f"{name}.xlsx").read_bytes())


def test_current_report_matches_worked_example(example):
    assert_same_rows(
        reports.current_report(example).select(*CHECKED_COLUMNS),
        EXPECTED_CURRENT_REPORT,
    )


def test_unclamped_and_net_fees_match_worked_example(example):
    unclamped = fees.compute_fee_metrics(example.fees, fees.UNCLAMPED_FEE_RULE)
    assert_same_rows(
        unclamped.select("student_id", "commissionable_amount"),
        [(1, 19500), (2, -2000), (3, None), (4, None)],
    )
    assert_same_rows(
        fees.compute_net_fees(example.fees),
        [
            ("1", -500, -2500, -3000),
            ("2", -3000, -3000, -6000),
            ("3", -700, -700, -1400),
        ],
    )


def test_report_rules_are_configurable(example):
    rules = Rules(
        pre_sessional_programmes=[1000],
        summer_school_programmes=[],
        flag_yes="yes",
        level_names={},
        match_missing_ids=False,
        always_name_source=True,
    )
    report = reports.current_report(example, rules=rules).where("row_id IN (2, 4, 6)")
    assert_same_rows(
        report.select(
            "agent_source", "level", "pres_sessional_course", "pres_sessional_fee"
        ),
        [
            ("Dynamics", "PR", "N", 0),
            ("Banner", None, "yes", 800),
            ("--", "UG", "yes", 0),
        ],
    )


def test_layouts_handle_missing_columns_differently(example):
    incomplete_extracts = example._replace(
        applications=example.applications.drop("agency_code", "program_code"),
        fees=example.fees.drop("enrolment_status"),
    )

    def select_fourth_row(report):
        return report.where("row_id = 4").select(
            "agent_code", "summer_school", "tuition_fee"
        )

    assert_same_rows(
        select_fourth_row(reports.current_report(incomplete_extracts)), [("--", "N", 0)]
    )
    assert_same_rows(
        select_fourth_row(reports.library_report(incomplete_extracts)),
        [(None, "--", 9000)],
    )


def test_completeness_audit_flags_missing_column(example):
    audit = audits.compute_completeness(
        reports.current_report(example), ["agent_code", "nickname"]
    )
    assert_same_rows(
        audit.select("column_name", "present", "total_rows", "populated", "non_blank"),
        [("agent_code", True, 7, 7, 5), ("nickname", False, 7, 0, 0)],
    )


def test_publishes_sharded_workbooks_and_audits_from_xlsx_inputs(spark, tmp_path):
    options = jobs.Options(shard_rows=4)
    report = jobs.publish_current_report(
        spark, write_example_workbooks(tmp_path), f"{tmp_path}/out", options
    )
    assert_same_rows(report.rows.select(*CHECKED_COLUMNS), EXPECTED_CURRENT_REPORT)

    manifest = report.audit("manifest").orderBy("shard").collect()
    shards = [read_first_sheet(Path(entry.path).read_bytes()) for entry in manifest]
    assert all(
        headers == [c.upper() for c in report.rows.columns[1:]] for headers, _ in shards
    )
    agent_codes = [[row[0] for row in rows] for _, rows in shards]
    assert agent_codes == [["B1", "D2", "--", "B4"], ["--", "D0", "D1"]]
    assert dict(report.audit("stage_counts").collect()) == {
        "applications_loaded": 7,
        "agents_deduplicated": 5,
        "fees_enrolled": 10,
        "fee_students": 4,
        "report_rows": 7,
    }
    non_blank = dict(
        report.audit("completeness").select("column_name", "non_blank").collect()
    )
    assert non_blank == {"agent_code": 5, "agent_source": 0, "agent_name": 6}


def test_reads_extract_split_across_workbooks(spark, sources, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(
        rows_to_workbook(TABLES["agents"][2:], HEADERS["agents"])
    )
    (tmp_path / "a.xlsx").write_bytes(
        rows_to_workbook(TABLES["agents"][:2], HEADERS["agents"])
    )
    inputs = read_extracts(
        spark, sources._replace(agents=Source(str(tmp_path), "xlsx"))
    )
    assert_same_rows(
        reports.current_report(inputs).select(*CHECKED_COLUMNS), EXPECTED_CURRENT_REPORT
    )


@pytest.mark.parametrize("form", ["csv", "parquet"])
def test_reads_raw_export_without_standard_column_names_or_row_ids(
    spark, tmp_path, form
):
    for kind in KINDS:
        export = pd.DataFrame(TABLES[kind]).rename(columns=HEADERS[kind])
        getattr(export, f"to_{form}")(tmp_path / f"{kind}.{form}", index=False)
    inputs = read_extracts(
        spark, Sources(*(f"{tmp_path}/{kind}.{form}" for kind in KINDS))
    )
    assert_same_rows(
        reports.current_report(inputs).select(*CHECKED_COLUMNS), EXPECTED_CURRENT_REPORT
    )


def write_part_file(path, kind, rows):
    """Write one part file of an extract, with only the columns present in `rows`."""
    path.parent.mkdir(exist_ok=True)
    part = pd.DataFrame(rows)
    if path.suffix == ".xlsx":
        path.write_bytes(
            rows_to_workbook(
                rows, {column: HEADERS[kind][column] for column in part.columns}
            )
        )
    elif path.suffix == ".json":
        part.to_json(path, orient="records", lines=True)
    else:
        getattr(part.rename(columns=HEADERS[kind]), f"to_{path.suffix[1:]}")(
            path, index=False
        )
    return Source(str(path.parent), path.suffix[1:])


@pytest.mark.parametrize("form", ["xlsx", "csv", "json", "parquet", "orc"])
def test_amounts_are_independent_of_file_format_and_first_part_schema(
    spark, sources, tmp_path, form
):
    def collect_tuition_fees(build_report, fee_source):
        rows = build_report(
            read_extracts(spark, sources._replace(fees=fee_source))
        ).where("tuition_fee > 0")
        return {row.tuition_fee for row in rows.collect()}

    first_id, second_id = (row["student_id"] for row in TABLES["applications"][:2])
    fee_without_status = make_fee_row(first_id, "70")
    del fee_without_status["enrolment_status"]
    for name in "ac":
        source = write_part_file(
            tmp_path / f"my parts/{name}.{form}", "fees", [fee_without_status]
        )
    assert collect_tuition_fees(reports.library_report, source) == {70}
    write_part_file(
        tmp_path / f"my parts/b.{form}", "fees", [make_fee_row(second_id, "9000")]
    )
    assert collect_tuition_fees(reports.current_report, source) == {9000}


@pytest.mark.parametrize("form", ["csv", "json", "parquet", "orc"])
def test_parts_without_row_ids_are_ordered_by_path_and_row(
    spark, sources, tmp_path, form
):
    for name in "cab":
        rows = [{"student_id": f"{name}{i}"} for i in range(3)]
        rows[0] |= {"assisting_code": "two\nlines"} if name == "b" else {}
        source = write_part_file(tmp_path / f"{name} 100%.{form}", "agents", rows)
    agents = read_extracts(spark, sources._replace(agents=source)).agents.orderBy(
        "row_id"
    )
    assert [row.student_id for row in agents.collect()] == [
        a + b for a in "abc" for b in "012"
    ]
    assert agents.select("row_id").distinct().count() == 9


def test_payment_coverage_deduplicates_payments(spark):
    payment = make_fee_row("1", "-600", transaction_type="P", sponsor_desc="Card")
    enrolled = {"student_id": "1", "agency_code": "A", "registration_code": "EN"}
    ledger = [make_fee_row("1", "1000"), payment, payment, payment | {"amount": "-100"}]
    inputs = make_extracts(spark, [enrolled], fees=ledger)
    coverage = commission.compute_payment_coverage(
        commission.attribute_students_to_agents(inputs), inputs.fees
    )
    assert_same_rows(coverage, [("A", 1, 0, 0, 1000, 700)])


@pytest.mark.parametrize("form", ["csv", "json", "orc"])
def test_published_extract_round_trips(spark, odd_dir, tmp_path, form):
    applications = read_table(spark, odd_dir, "applications")
    target = f"{tmp_path}/copy.{form}"
    publish_extract(applications, Source.of(target))
    reloaded = read_extracts(
        spark, extract_sources(odd_dir)._replace(applications=target)
    )
    assert_same_rows(reloaded.applications, applications)


@pytest.mark.parametrize("form", ["parquet", "csv", "json"])
def test_missing_amount_column_raises_with_column_name(
    spark, example, sources, tmp_path, form
):
    target = Source(f"{tmp_path}/fees", form)
    publish_extract(example.fees.drop("amount"), target)
    with pytest.raises(ValueError, match="fees lacks the column 'amount'"):
        jobs.publish_current_report(
            spark, sources._replace(fees=target), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_cohort_report_requires_all_columns(spark, tmp_path):
    incomplete_headers = {
        column: header
        for column, header in DIALECTS["cohort"].items()
        if column != "faculty"
    }
    with pytest.raises(ValueError, match="applications.xlsx.*missing columns: Faculty"):
        jobs.publish_cohort_report(
            spark,
            write_example_workbooks(tmp_path, applications=incomplete_headers),
            "unused",
        )


def test_empty_cohort_publishes_workbook_and_stage_counts(spark, sources, tmp_path):
    report = jobs.publish_cohort_report(spark, sources, str(tmp_path), year="2030-31")
    headers, rows = read_exported_sheet(report.location)
    assert (len(headers), rows) == (26, [])
    counts = dict(report.audit("stage_counts").collect())
    assert counts == {"applications_loaded": 7, "applications_in_cohort": 0}


def test_report_request_returns_location_or_error(spark, tmp_path):
    write_example_workbooks(tmp_path, applications=DIALECTS["previous"])
    keys = [f"{kind}.xlsx" for kind in KINDS]
    response = jobs.handle_report_request(spark, str(tmp_path), *keys)
    assert response == {"location": f"{tmp_path}/final_reports"}
    headers, rows = read_exported_sheet(response["location"], "final_report")
    assert (len(headers), len(rows)) == (38, 7)
    assert {"Agent Code", "Student ID", "Latest Decision", "LEVL_CODE", "LEVEL"} < set(
        headers
    )

    published_files = list_files(tmp_path)
    response = jobs.handle_report_request(spark, str(tmp_path), *keys[:2], "gone.csv")
    assert "gone.csv does not exist" in response["error"]
    with mock.patch.object(jobs, "export_workbooks", side_effect=OSError("disk full")):
        assert jobs.handle_report_request(spark, str(tmp_path), *keys) == {
            "error": "disk full"
        }
    assert list_files(tmp_path) == published_files


def test_renamed_report_accepts_custom_column_names(spark, sources, tmp_path):
    report = jobs.publish_renamed_report(
        spark, sources, str(tmp_path), names={"student_id": "no"}
    )
    headers, _ = read_exported_sheet(report.location)
    assert headers[2:6] == ["AGENT_NAME", "NO", "APPLICATION DATE", "ENTRY_TERM"]


def test_cli_publishes_net_report_with_all_source_columns(spark, tmp_path, capsys):
    headers = DIALECTS["cohort"] | {"remark": "Notes", "other remark": "Notes"}
    inputs = write_example_workbooks(tmp_path, applications=headers)
    (tmp_path / "rules.json").write_text(json.dumps({"match_missing_ids": False}))
    args = [
        "report",
        "--layout=net",
        f"--output={tmp_path}",
        f"--rules={tmp_path}/rules.json",
    ]
    args += [f"--{kind}={location}" for kind, location in zip(KINDS, inputs)]

    assert cli.main([*args, "--year=24-25"]) == 0
    assert "rows_with_fees" in capsys.readouterr().out
    summary = spark.read.parquet(f"{tmp_path}/final_reports/summary")
    assert_same_rows(summary, [(2, date(2024, 7, 1), date(2024, 8, 1), 1, 0)])
    exported_headers, _ = read_exported_sheet(tmp_path / "final_reports")
    assert exported_headers[:18] == [
        *DIALECTS["cohort"].values(),
        "Notes",
        "Notes.1",
        "Application_Year",
    ]

    assert cli.main([*args, "--year=24-26"]) == 1
    assert "not an academic year" in capsys.readouterr().err


def test_grouped_workbooks_contain_each_row_exactly_once(spark, data_dir, tmp_path):
    shard_rows = 400 if data_dir.endswith("sf0.01") else 25
    report = reports.current_report(read_extract_tables(spark, data_dir))
    manifest = jobs.publish_grouped_workbooks(
        report, f"{tmp_path}/out", shard_rows=shard_rows
    ).collect()
    rows = run_sql(
        data_dir, f"FROM ({reports_sql.CURRENT_REPORT}) ORDER BY row_id"
    ).to_pylist()
    assert sum(entry.data_rows for entry in manifest) == len(rows)
    assert sorted(entry.path for entry in manifest) == [
        f"{tmp_path}/{path}"
        for path in list_files(tmp_path)
        if "/manifest/" not in path
    ]
    for entry in manifest:
        year_rows = [
            row
            for row in rows
            if (row["application_year"] or "--") == entry.application_year
        ]
        shard = year_rows[(entry.shard - 1) * shard_rows : entry.shard * shard_rows]
        cells = [value for row in shard for value in list(row.values())[1:]]
        assert entry[3:] == (
            len(shard),
            shard[0]["row_id"],
            shard[-1]["row_id"],
            sum(value not in (None, "") for value in cells),
            sum(len(str(value)) > 32_767 for value in cells),
        )
        _, exported_rows = read_first_sheet(Path(entry.path).read_bytes())
        assert [row[0] for row in exported_rows] == [row["agent_code"] for row in shard]


def test_clean_and_quarantined_rows_reconcile_with_input(spark, odd_dir, tmp_path):
    inputs = read_extract_tables(spark, odd_dir)
    publish_quarantine(inputs, str(tmp_path))
    for kind, extract in zip(KINDS, inputs):
        clean = spark.read.parquet(f"{tmp_path}/checked/{kind}/clean")
        quarantine = spark.read.parquet(f"{tmp_path}/checked/{kind}/quarantine")
        assert clean.count() + quarantine.count() == extract.count()
        assert dict(clean.dtypes)["student_id"] == "bigint"
        assert (
            quarantine.select(*CELLS[kind])
            .exceptAll(extract.select(*CELLS[kind]))
            .isEmpty()
        )


def test_net_report_streams_raw_notes_to_workbook(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "100000")
    notes = [rng.randbytes(8_000).hex() for _ in range(400)]
    enrolled = {
        "student_id": "1",
        "registration_code": "EN",
        "application_date": "2023-09-01",
    }
    applications = [{**enrolled, "decision_description": note} for note in notes]
    input_dir = write_tables(
        tmp_path / "in", applications=applications, agents=[], fees=[]
    )
    with workbook_memory(tmp_path) as memory_peaks:
        report = jobs.publish_net_report(
            session, extract_sources(input_dir), str(tmp_path)
        )
    content = Path(report.location, f"{jobs.REPORT_NAME}.xlsx").read_bytes()
    assert max(memory_peaks) < 0.3 * len(content)
    headers, rows = read_first_sheet(content)
    assert [row[headers.index("Decision_Description")] for row in rows] == notes
