"""Test report reruns, intake resubmissions and recovery of interrupted backlog processing."""

import re
from datetime import timedelta

import pytest

from rollbook.jobs.intakes import (
    IntakeReportStore,
    ReportBacklogProcessor,
    RequestReportStore,
)
from rollbook.plans import intakes
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    make_extracts,
    fail_on_commit,
    make_fee_row,
    list_files,
    table,
)

# Student IDs per request. Requests 1 to 3 share an intake; request 2 is the latest of the three.
STUDENTS_BY_REQUEST = {1: ["10", "11"], 2: ["10"], 3: ["12"], 4: ["10"]}


def make_request_extracts(spark, students):
    pairs = [
        (request_id, student) for request_id, ids in students.items() for student in ids
    ]
    return make_extracts(
        spark,
        applications=[
            {"request_id": request, "student_id": student} for request, student in pairs
        ],
        fees=[
            make_fee_row(student, f"{request}000", request_id=request)
            for request, student in pairs
        ],
    )


def select_tuition_fees(reports_df):
    return reports_df.select("request_id", "applicant_no", "tuition_fee")


@pytest.fixture(scope="module")
def requests(spark):
    intake = {"uni_id": "U 1", "intake_id": "2024/09"}
    rows = [
        {"request_id": 1, **intake},
        {"request_id": 2, **intake, "requested_at": BASE_TIMESTAMP + timedelta(days=1)},
        {"request_id": 3, **intake},
        {"request_id": 4},
        {"request_id": 5, **intake, "requested_at": BASE_TIMESTAMP + timedelta(days=2)},
    ]
    return table(spark, "report_requests", rows)


def test_rerun_overwrites_only_selected_requests(spark, requests, tmp_path):
    store = RequestReportStore(spark, str(tmp_path))
    store.publish(make_request_extracts(spark, STUDENTS_BY_REQUEST), requests)
    store.rerun(
        make_request_extracts(spark, {1: ["13"], 2: ["14"]}),
        requests.filter("request_id IN (1, 3)"),
    )
    assert_same_rows(
        select_tuition_fees(store.read_intake("U 1", "2024/09")),
        [(1, 13, 1000), (2, 10, 2000)],
    )
    assert_same_rows(select_tuition_fees(store.read_intake("", "")), [(4, 10, 4000)])


def test_read_intake_prunes_partitions(spark, requests, tmp_path, capsys):
    store = RequestReportStore(spark, str(tmp_path))
    store.publish(make_request_extracts(spark, STUDENTS_BY_REQUEST), requests)
    reassigned_df = table(
        spark, "report_requests", [{"request_id": 1, "uni_id": "U 2"}]
    )
    store.publish(make_request_extracts(spark, {1: ["13"]}), reassigned_df)
    assert_same_rows(
        select_tuition_fees(store.read_intake("U 1", "2024/09")),
        [(2, 10, 2000), (3, 12, 3000)],
    )
    assert_same_rows(select_tuition_fees(store.read_intake("U 2", "")), [(1, 13, 1000)])
    assert store.read().count() == 4

    store.read_intake("U 1", "2024/09").explain("formatted")
    plan = capsys.readouterr().out
    scans = re.findall("PartitionFilters: .*", plan)
    assert len(scans) == plan.count("ReadSchema") and "EqualTo(uni_id,U 1)" in plan
    assert all(re.search(r"intake_bucket#\w+ = ", scan) for scan in scans)


def test_filters_by_request_above_broadcast_threshold(spark, requests, monkeypatch):
    monkeypatch.setattr(intakes, "MAX_BROADCAST_REQUESTS", 1)
    filtered = intakes.filter_extracts_by_request(
        make_request_extracts(spark, STUDENTS_BY_REQUEST),
        requests.filter("request_id IN (2, 4)"),
    )
    reports_df = intakes.request_reports(filtered, requests)
    assert_same_rows(select_tuition_fees(reports_df), [(2, 10, 2000), (4, 10, 4000)])


def test_only_newer_submission_replaces_intake(spark, requests, tmp_path):
    inputs = make_request_extracts(spark, STUDENTS_BY_REQUEST)
    store = IntakeReportStore(spark, str(tmp_path))
    store.merge(inputs, requests.filter("request_id = 1"))
    with fail_on_commit("_commits"), pytest.raises(InterruptedError):
        store.merge(inputs, requests)
    assert_same_rows(select_tuition_fees(store.read()), [(1, 10, 1000), (1, 11, 1000)])
    for condition in ("request_id = 2", "request_id <> 2", "true"):
        store.merge(inputs, requests.filter(condition))
        assert_same_rows(select_tuition_fees(store.read()), [(2, 10, 2000)])


def test_backlog_resumes_after_interruption(spark, requests, tmp_path):
    def make_processor():
        return ReportBacklogProcessor(spark, str(tmp_path))

    def get_statuses():
        return [
            row.status
            for row in make_processor().status(requests).orderBy("request_id").collect()
        ]

    assert get_statuses() == ["pending"] * 5
    assert (
        make_processor().work(
            make_request_extracts(spark, STUDENTS_BY_REQUEST),
            requests,
            waves=5,
            stop_after=1,
        )
        == 1
    )
    with fail_on_commit("finished/_commits"), pytest.raises(InterruptedError):
        make_processor().work(
            make_request_extracts(spark, STUDENTS_BY_REQUEST), requests
        )
    assert get_statuses() == ["published", *["pending"] * 4]

    # Use different student IDs to detect which requests are reprocessed after the restart.
    make_processor().work(
        make_request_extracts(spark, {1: ["20"], 2: ["20"], 4: ["20"]}), requests
    )
    assert get_statuses() == ["published", "published", "empty", "published", "empty"]
    assert_same_rows(
        select_tuition_fees(make_processor().reports.read()),
        [(1, 10, 1000), (1, 11, 1000), (2, 20, 2000), (4, 20, 4000)],
    )

    files_before = list_files(tmp_path)
    assert (
        make_processor().work(
            make_request_extracts(spark, STUDENTS_BY_REQUEST), requests
        )
        == 0
    )
    assert list_files(tmp_path) == files_before
