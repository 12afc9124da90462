"""Tests for streaming jobs: failure recovery, batch replay, late data and backfills."""

import itertools
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook import cli
from rollbook.streaming.aggregates import (
    FeeMetricsStream,
    FirstAgentStream,
    LoadQualityStream,
)
from rollbook.streaming.backfill import backfill
from rollbook.streaming.deliveries import BundleMergeStream, UploadedReportStream
from rollbook.streaming.report import ReportStream
from tests.handmade_xlsx import build_workbook
from tests.support import (
    BASE_TIMESTAMP,
    REDUCTION,
    make_arrow_table,
    assert_same_rows,
    fail_on_commit,
    make_fee_row,
    table,
)
from tests.usage import task_metrics


class StreamingJobHarness:
    """Writes input files for a streaming job and runs it until all available data is processed."""

    def __init__(self, folder, job):
        self._folder = folder
        self._job = job
        self._numbers = itertools.count()
        for name in job.inputs:
            (folder / name).mkdir(parents=True)

    def deliver(self, **tables):
        for name, rows in tables.items():
            path = self._folder / name / f"{next(self._numbers)}.parquet"
            pq.write_table(make_arrow_table(name, rows), path)
        self._job.catch_up(str(self._folder))
        return self._job.result.read()

    def deliver_despite_a_stop(self, path_part, **tables):
        with fail_on_commit(path_part), pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            self.deliver(**tables)
        return self.deliver()


def uncommit_first_batch(state_dir):
    """Simulate a crash between writing the first batch and committing its checkpoint."""
    for name in ("0", ".0.crc"):
        (state_dir / "progress" / "commits" / name).unlink(missing_ok=True)


def measure_backfill_memory(job, folder):
    """Backfill 30 days per input and return the peak memory of each task partitioning by period."""
    rows = [
        make_fee_row(
            "1", "9", received_at=BASE_TIMESTAMP + timedelta(days=day * 7 % 30)
        )
        for day in range(30)
    ]
    history = {name: table(job.spark, name, rows).coalesce(1) for name in job.inputs}
    with task_metrics(job.spark, folder) as tasks, mock.patch.object(job, "catch_up"):
        backfill(job, history, f"{folder}/in")
    job.catch_up(f"{folder}/in")
    write_tasks = (task for task in tasks if task["Output Metrics"]["Records Written"])
    return [task["Peak Execution Memory"] for task in write_tasks]


def test_batch_replay_is_idempotent_for_streaming_state(spark, tmp_path):
    harness = StreamingJobHarness(
        tmp_path / "in", FeeMetricsStream(spark, f"{tmp_path}/state")
    )
    harness.deliver(
        fees=[
            make_fee_row("1", "900"),
            make_fee_row("1", "900"),
            make_fee_row("2", "50"),
        ]
    )
    uncommit_first_batch(tmp_path / "state")
    result_df = harness.deliver_despite_a_stop(
        "_commits", fees=[make_fee_row("1.0", "-100", REDUCTION)]
    )
    metrics_df = result_df.select("student_id", "commissionable_amount", "fee_rows")
    assert_same_rows(metrics_df, [(1, 800, 3), (2, 50, 1)])


def test_batch_replay_is_idempotent_for_stored_counts(spark, tmp_path):
    job = LoadQualityStream(
        spark, f"{tmp_path}/state", table(spark, "report_requests", [])
    )
    harness = StreamingJobHarness(tmp_path / "in", job)
    harness.deliver(fees=[make_fee_row("1", "waived")])
    uncommit_first_batch(tmp_path / "state")
    result_df = harness.deliver(fees=[make_fee_row("1", "5")])
    assert_same_rows(result_df.select("fee_rows", "unusable_amounts"), [(2, 1)])


def test_late_record_with_lower_row_id_replaces_stored_record(spark, tmp_path):
    harness = StreamingJobHarness(
        tmp_path / "in", FirstAgentStream(spark, f"{tmp_path}/state")
    )
    harness.deliver(agents=[{"row_id": 5, "assisting_code": "A"}])
    result_df = harness.deliver(
        agents=[{"row_id": 2, "student_id": "?"}, {"row_id": 9}]
    )
    assert_same_rows(
        result_df.select("row_id", "assisting_code", "rows_seen"), [(2, None, 3)]
    )


def test_cli_streams_one_file_per_batch(spark, tmp_path):
    (tmp_path / "fees").mkdir()
    for i in range(2):
        pq.write_table(
            make_arrow_table("fees", [make_fee_row("1", "9")]),
            tmp_path / f"fees/{i}.parquet",
        )
    path_args = [f"--inbox={tmp_path}", f"--state={tmp_path}/state"]
    assert cli.main(["stream", "fee-metrics", *path_args, "--files-per-batch=1"]) == 0
    result_table = FeeMetricsStream(spark, f"{tmp_path}/state").result
    assert (len(result_table.commits()), result_table.read().first().fee_rows) == (2, 2)
    assert cli.main(["stream", "bundles", *path_args]) == 1


def test_interrupted_backfill_resumes_and_processes_rows_exactly_once(spark, tmp_path):
    history = [
        make_fee_row("1", "9", received_at=BASE_TIMESTAMP + timedelta(days=day))
        for day in range(30)
    ]
    job = FeeMetricsStream(spark, f"{tmp_path}/state")
    backfill_args = (job, {"fees": table(spark, "fees", history)}, f"{tmp_path}/in")
    with fail_on_commit("commit_no=1"), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        backfill(*backfill_args)
    assert 0 < job.result.read().first().fee_rows < 15
    backfill(*backfill_args)
    assert (len(job.result.commits()), job.result.read().first().fee_rows) == (3, 30)


def test_backfill_limits_batch_size_and_uses_rocksdb_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollbook.streaming.job.BYTES_PER_BATCH", 1)
    job = FeeMetricsStream(spark, f"{tmp_path}/state")
    history_df = table(spark, "fees", [make_fee_row("1", "9")] * 30).repartition(3)
    backfill(job, {"fees": history_df}, f"{tmp_path}/in", steps=1)
    assert (len(job.result.commits()), job.result.read().first().fee_rows) == (3, 30)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "state/progress/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_fee_metrics_backfill_does_not_buffer_input(spark, tmp_path):
    job = FeeMetricsStream(spark, f"{tmp_path}/state")
    assert measure_backfill_memory(job, tmp_path) == [0]
    assert job.result.read().first().fee_rows == 30
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_load_quality_backfill_does_not_buffer_input(spark, tmp_path):
    job = LoadQualityStream(
        spark, f"{tmp_path}/state", table(spark, "report_requests", [])
    )
    assert measure_backfill_memory(job, tmp_path) == [0]
    assert_same_rows(job.result.read().select("fee_rows"), [(1,)] * 30)


def test_load_quality_shuffle_is_bounded_with_high_cardinality_timestamps(
    spark, tmp_path
):
    requests_df = table(spark, "report_requests", [{"uni_id": "U"}])
    harness = StreamingJobHarness(
        tmp_path / "in", LoadQualityStream(spark, f"{tmp_path}/state", requests_df)
    )
    timestamps = (BASE_TIMESTAMP + timedelta(minutes=minute) for minute in range(3_600))
    fees = [
        make_fee_row("1", "9", received_at=ts, request_id=request_id)
        for ts in timestamps
        for request_id in (1, 2)
    ]
    with task_metrics(spark, tmp_path) as tasks:
        result_df = harness.deliver(fees=fees)
    expected_matched = [(1, "U", 720, 0), (2, "U", 1_440, 719), (3, "U", 1_440, 1_440)]
    expected_unmatched = [(1, "", 720, 0), (2, "", 1_440, 0), (3, "", 1_440, 0)]
    counts_df = result_df.selectExpr(
        "day(received_day)", "uni_id", "fee_rows", "late_rows"
    )
    assert_same_rows(counts_df, expected_matched + expected_unmatched)
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        <= 6
    )


def test_report_backfill_does_not_buffer_any_input(spark, tmp_path):
    job = ReportStream(spark, f"{tmp_path}/state", ["commissionable_amount"])
    assert measure_backfill_memory(job, tmp_path) == [0, 0, 0]
    assert_same_rows(job.result.read(), [(row_id, 9) for row_id in range(1, 31)])


def test_bundle_transitions_from_waiting_to_merged_to_rejected(spark, tmp_path):
    bundles_df = table(spark, "bundles", [{"bundle_id": 1, "destination": "store"}])
    harness = StreamingJobHarness(
        tmp_path / "in", BundleMergeStream(spark, f"{tmp_path}/state", bundles_df)
    )

    def make_file_rows(*file_numbers):
        return [
            {"bundle_id": 1, "file_no": n, "file_name": "", "payload": ""}
            for n in file_numbers
        ]

    def select_status(df):
        return df.select("file_count", "status", "file_size")

    assert_same_rows(
        select_status(harness.deliver(bundle_files=make_file_rows(3, 3, 1))),
        [(2, "waiting", None)],
    )
    merged_df = harness.deliver_despite_a_stop(
        "result/_commits", bundle_files=make_file_rows(1, 2)
    )
    assert_same_rows(select_status(merged_df), [(3, "merged", 56)])
    assert_same_rows(
        select_status(harness.deliver(bundle_files=make_file_rows(4))),
        [(4, "rejected", None)],
    )


def test_reuploaded_workbook_replaces_or_retracts_report(spark, tmp_path):
    job = UploadedReportStream(
        spark, f"{tmp_path}/state", table(spark, "report_requests", [])
    )
    harness = StreamingJobHarness(tmp_path / "in", job)

    def make_upload(workbook_id, kind, *rows):
        return {
            "workbook_id": workbook_id,
            "kind": kind,
            "file_bytes": build_workbook(*rows),
        }

    def get_report_state(df):
        return job.statuses.read().first().status, [
            row.applicant_no for row in df.collect()
        ]

    initial_uploads = [
        make_upload(5, "applications", ["ID"], ["1"]),
        make_upload(6, "agents", ["Banner ID"]),
    ]
    assert get_report_state(harness.deliver(workbooks=initial_uploads)) == (
        "missing_workbook",
        [],
    )
    fees_upload = make_upload(7, "fees", ["Student ID", "Original Transaction Value"])
    stale_upload = make_upload(2, "applications", ["ID"], ["8"], ["9"])
    report_df = harness.deliver_despite_a_stop(
        "result/_commits", workbooks=[fees_upload, stale_upload]
    )
    assert get_report_state(report_df) == ("ok", [1])
    assert get_report_state(
        harness.deliver(workbooks=[make_upload(8, "agents", ["id"])])
    ) == ("missing_column", [])


def test_report_stream_upserts_only_new_and_changed_rows(spark, tmp_path):
    columns = ["agent_code", "commissionable_amount"]
    job = ReportStream(spark, f"{tmp_path}/state", columns)
    harness = StreamingJobHarness(tmp_path / "in", job)
    initial_df = harness.deliver(
        applications=[{"student_id": "1"}, {"student_id": "2"}],
        agents=[{"row_id": 7, "student_id": "1", "assisting_code": "later"}],
        fees=[
            make_fee_row("1", "900"),
            make_fee_row("2", "70"),
            make_fee_row("3", "50"),
        ],
    )
    assert_same_rows(initial_df, [(1, "later", 900), (2, "--", 70)])
    updated_df = harness.deliver_despite_a_stop(
        "result/_commits",
        applications=[{"row_id": 3, "student_id": "3"}],
        agents=[{"row_id": 4, "student_id": "1", "assisting_code": "earlier"}],
        fees=[make_fee_row("1", "-100", REDUCTION), make_fee_row("2", "60")],
    )
    assert_same_rows(updated_df, [(1, "earlier", 800), (2, "--", 70), (3, "--", 50)])
    commit_path = (
        f"{job.result.location}/commit_no=1/attempt={job.result.commits()[-1].attempt}"
    )
    assert_same_rows(spark.read.parquet(commit_path).select("row_id"), [(1,), (3,)])
