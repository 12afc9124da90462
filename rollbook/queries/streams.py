"""Queries that backfill each streaming job from the full input tables and return its output."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.reports import KEY_METRIC_COLUMNS
from rollbook.schemas import INTAKE_KEYS
from rollbook.sources.tables import read_table
from rollbook.storage import scratch_folder
from rollbook.streaming import aggregates, deliveries
from rollbook.streaming.backfill import backfill
from rollbook.streaming.job import StreamJob
from rollbook.streaming.report import ReportStream


def stream_fee_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update fee metrics per enrolled student as ledger entries arrive."""
    return _run_backfill(spark, data_dir, aggregates.FeeMetricsStream)


def stream_first_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first agent record per student, handling out-of-order records."""
    return _run_backfill(spark, data_dir, aggregates.FirstAgentStream)


def stream_weekly_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running application counts per week and study level."""
    return _run_backfill(spark, data_dir, aggregates.WeeklyApplicationsStream)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of invalid and late ledger rows per day and university."""
    requests = read_table(spark, data_dir, "report_requests")
    return _run_backfill(spark, data_dir, aggregates.LoadQualityStream, requests)


def stream_merge_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bundle as soon as all of its files have arrived."""
    bundles = read_table(spark, data_dir, "bundles")
    return _run_backfill(spark, data_dir, deliveries.BundleMergeStream, bundles)


def stream_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each upload's report once all its workbooks arrive, and rebuild it if one is resent."""
    requests = read_table(spark, data_dir, "report_requests")
    reports = _run_backfill(spark, data_dir, deliveries.UploadedReportStream, requests)
    return reports.select("request_id", "row_no", *INTAKE_KEYS, *KEY_METRIC_COLUMNS)


def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows into the main report as applications, agent records and fees arrive."""
    return _run_backfill(spark, data_dir, ReportStream, KEY_METRIC_COLUMNS)


def _run_backfill(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], *arguments: object
) -> DataFrame:
    scratch_dir = scratch_folder(spark, "stream")
    job = job_type(spark, posixpath.join(scratch_dir, "state"), *arguments)
    tables = {name: read_table(spark, data_dir, name) for name in job.inputs}
    backfill(job, tables, posixpath.join(scratch_dir, "inbox"))
    return job.result.read()
