"""Queries for each enrolment report layout and the per-request report tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs import reports as jobs
from rollbook.jobs.intakes import (
    IntakeReportStore,
    ReportBacklogProcessor,
    RequestReportStore,
)
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.plans import audits, intakes, reports
from rollbook.plans.agents import AGENT_COLUMNS
from rollbook.schemas import INTAKE_KEYS
from rollbook.sources.tables import extract_sources, read_extract_tables, read_table
from rollbook.storage import scratch_folder


def report_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: each application with its agent, course flags, fees and commission."""
    output_dir = scratch_folder(spark, "current-report")
    return jobs.publish_current_report(
        spark, extract_sources(data_dir), output_dir
    ).rows


def report_stored_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report from a bucketed student table that later reports can reuse."""
    applications, agents, fees = extract_sources(data_dir)
    output_dir = scratch_folder(spark, "stored-students")
    options = jobs.Options(workbooks=False)
    students_path = posixpath.join(output_dir, "students")
    jobs.publish_students(spark, agents, fees, students_path)
    return jobs.publish_report_from_students(
        spark, applications, students_path, output_dir, options
    ).rows


def report_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the previous layout, with separate programme code and title and no placeholders."""
    output_dir = scratch_folder(spark, "previous-report")
    return jobs.publish_previous_report(
        spark, extract_sources(data_dir), output_dir
    ).rows


def report_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with zero-filled ids and unclamped (possibly negative) commission."""
    source_keys = map(posixpath.basename, extract_sources(data_dir))
    response = jobs.handle_report_request(
        spark, data_dir, *source_keys, scratch_folder(spark, "library")
    )
    if "error" in response:
        raise ValueError(response["error"])
    return spark.read.parquet(posixpath.join(response["location"], "table"))


def report_library_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled report with the final column names."""
    output_dir = scratch_folder(spark, "renamed-report")
    return jobs.publish_renamed_report(
        spark, extract_sources(data_dir), output_dir
    ).rows


def report_cohort(
    spark: SparkSession, data_dir: str, year: str = "2023-24"
) -> DataFrame:
    """Report one year's enrolled applications with the source system of each agent."""
    output_dir = scratch_folder(spark, "cohort-report")
    return jobs.publish_cohort_report(
        spark, extract_sources(data_dir), output_dir, year=year
    ).rows


def report_net(spark: SparkSession, data_dir: str, year: str = "23-24") -> DataFrame:
    """Report raw enrolled applications with agents and net fees for one July-to-June year."""
    output_dir = scratch_folder(spark, "net-report")
    return jobs.publish_net_report(
        spark, extract_sources(data_dir), output_dir, year=year
    ).rows


def report_summary(
    spark: SparkSession, data_dir: str, year: str = "23-24"
) -> DataFrame:
    """Summarise the size, date range and coverage of the net report."""
    report = reports.net_report(read_extract_tables(spark, data_dir), year)
    return reports.summarize_net_report(report)


def report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to its student's enrolled fee entries within the same request."""
    return reports.build_detail_report(
        read_extract_tables(spark, data_dir), intakes.REQUEST_SCOPE
    )


def application_fee_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolled fee entries for each application, across all requests."""
    applications, _, fees = read_extract_tables(spark, data_dir)
    return reports.build_fee_ledger(applications, fees)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main report as a table and return the row count after each stage."""
    output_dir = scratch_folder(spark, "current-report")
    options = jobs.Options(workbooks=False)
    run = jobs.publish_current_report(
        spark, extract_sources(data_dir), output_dir, options
    )
    return run.audit("stage_counts")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of the agent columns in each request's report."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    enriched_df = reports.with_reported_agents(
        applications, agents, intakes.REQUEST_SCOPE
    )
    return audits.compute_completeness(
        enriched_df, AGENT_COLUMNS, intakes.REQUEST_SCOPE
    ).drop("present")


def write_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main report as one set of workbooks per academic year and return the manifest."""
    report = reports.current_report(read_extract_tables(spark, data_dir))
    return jobs.publish_grouped_workbooks(
        report, scratch_folder(spark, "yearly-workbooks")
    )


def report_by_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's tagged report to a table partitioned by intake and read it back."""
    store = RequestReportStore(spark, scratch_folder(spark, "request-reports"))
    store.publish(
        read_extract_tables(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )
    return store.read()


def report_resent_intakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports for resubmitted intakes, reading only their partitions."""
    requests = read_table(spark, data_dir, "report_requests")
    store = RequestReportStore(spark, scratch_folder(spark, "request-reports"))
    store.publish(read_extract_tables(spark, data_dir), requests)
    keyed_requests = requests.filter(
        (F.col("uni_id") != "") & (F.col("intake_id") != "")
    )
    return store.read_intakes(
        keyed_requests.groupBy(*INTAKE_KEYS).count().filter(F.col("count") > 1)
    )


def report_intake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each intake's first submission, upsert all later ones and return the result."""
    extracts = read_extract_tables(spark, data_dir)
    requests = read_table(spark, data_dir, "report_requests")
    eligible_requests = intakes.filter_eligible_requests(
        requests, extracts.applications
    )
    store = IntakeReportStore(spark, scratch_folder(spark, "intake-reports"))
    store.merge(
        extracts,
        keep_first_per_key(eligible_requests, INTAKE_KEYS, intakes.submission_order()),
    )
    store.merge(extracts, requests)
    return store.read().select(
        "row_id", *INTAKE_KEYS, "request_id", *reports.KEY_METRIC_COLUMNS
    )


def report_backlog_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process half the backlog, finish it in a second run and return each request's status."""
    extracts = read_extract_tables(spark, data_dir)
    requests = read_table(spark, data_dir, "report_requests")
    output_dir = scratch_folder(spark, "backlog")
    ReportBacklogProcessor(spark, output_dir).work(
        extracts, requests, waves=2, stop_after=1
    )
    resumed_processor = ReportBacklogProcessor(spark, output_dir)
    resumed_processor.work(extracts, requests)
    return resumed_processor.status(requests)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students added, removed or changed by each intake's latest resubmission."""
    return intakes.intake_changes(
        read_extract_tables(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )
