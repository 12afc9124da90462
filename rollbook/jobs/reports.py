"""Jobs that read three input locations and publish a report.

Each job atomically publishes the directory `<output>/final_reports`. It contains the report as a
Parquet `table`, XLSX workbooks sharded at the sheet row limit, their `manifest`, and the job's
audit tables. A failed run leaves the previous report unchanged.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.concurrency import run_concurrently
from rollbook.functions.text import blank_to_placeholder
from rollbook.operators.columns import add_missing_columns, rename_columns
from rollbook.operators.joins import join_bucketed, join_sliced
from rollbook.plans import audits, reports
from rollbook.plans.agents import AGENT_COLUMNS
from rollbook.plans.layouts import (
    COHORT_YEAR,
    DERIVED_HEADERS,
    LAYOUTS,
    MAPPED_NAMES,
    resolve_export_headers,
)
from rollbook.rules import DEDUCTION_ENTRY, DEFAULT_RULES, Rules
from rollbook.schemas import (
    AGENT_HEADERS,
    CELLS,
    DIALECTS,
    ESSENTIAL_CELLS,
    missing_column_defaults,
)
from rollbook.sinks.bucketed_table import publish_bucketed, read_bucketed
from rollbook.sinks.files import write_files
from rollbook.sinks.publish import publishing
from rollbook.sinks.workbooks import MAX_DATA_ROWS, empty_workbook, export_workbooks
from rollbook.sources.extracts import (
    Source,
    Sources,
    original_header,
    read_extract,
    read_extracts,
)

REPORT_FOLDER = "final_reports"
REPORT_NAME = "final_enrolment_report"


@dataclass(frozen=True)
class Options:
    """Business rules and workbook export settings for a run.

    `header_map` renames workbook headers by exact match.
    """

    rules: Rules = DEFAULT_RULES
    workbooks: bool = True
    workbook_name: str = REPORT_NAME
    shard_rows: int = MAX_DATA_ROWS
    header_map: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class PublishedReport:
    """The location, stored rows and audit table names of a published report."""

    location: str
    rows: DataFrame
    audits: Sequence[str] = ()

    def audit(self, name: str) -> DataFrame:
        """Read an audit table stored with the report."""
        return self.rows.sparkSession.read.parquet(posixpath.join(self.location, name))


@storage.tidy()
def publish_current_report(
    spark: SparkSession, sources: Sources, output: str, options: Options = Options()
) -> PublishedReport:
    """Publish the main report with `stage_counts` and agent column `completeness` audits."""
    applications, agents, fees = reports.conform_extracts(read_extracts(spark, sources))
    with storage.staged(
        reports.build_student_facts(agents, fees, rules=options.rules)
    ) as students:
        return _publish_current(applications, students, join_sliced, output, options)


@storage.tidy()
def publish_students(
    spark: SparkSession,
    agents: Source | str,
    fees: Source | str,
    location: str,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
) -> DataFrame:
    """Pre-aggregate agents and fees to one row per student, for reuse by later reports.

    The table is bucketed by `student_id` into `buckets` buckets, by default one per shuffle
    partition. A report built from it runs one task per bucket.
    """
    inputs = (
        _read_conformed_extract(spark, agents, "agents"),
        _read_conformed_extract(spark, fees, "fees"),
    )
    students = reports.build_student_facts(*inputs, rules=rules)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return publish_bucketed(students, location, "student_id", buckets)


@storage.tidy()
def publish_report_from_students(
    spark: SparkSession,
    applications: Source | str,
    students: str,
    output: str,
    options: Options = Options(),
) -> PublishedReport:
    """Like `publish_current_report`, but use the table `publish_students` wrote to `students`.

    Only the applications are shuffled, and neither agents nor fees are read.
    """
    applications_df = _read_conformed_extract(spark, applications, "applications")
    students_df = read_bucketed(spark, students)
    return _publish_current(
        applications_df, students_df, join_bucketed, output, options
    )


@storage.tidy()
def publish_previous_report(
    spark: SparkSession, sources: Sources, output: str, options: Options = Options()
) -> PublishedReport:
    """Publish the report in the previous layout."""
    extracts = read_extracts(spark, sources, ["previous"])
    return _publish_report(
        reports.previous_report(extracts, options.rules), output, options
    )


@storage.tidy()
def publish_library_report(
    spark: SparkSession, sources: Sources, output: str, options: Options = Options()
) -> PublishedReport:
    """Publish the zero-filled, unclamped report with its source headers."""
    report = reports.library_report(
        read_extracts(spark, sources, ["previous"]), options.rules
    )
    return _publish_report(report, output, options, LAYOUTS["library"].headers)


@storage.tidy()
def publish_renamed_report(
    spark: SparkSession,
    sources: Sources,
    output: str,
    options: Options = Options(),
    names: Mapping[str, str] = reports.OUTPUT_COLUMN_NAMES,
) -> PublishedReport:
    """Publish the zero-filled, unclamped report with its columns renamed according to `names`."""
    report = reports.library_report(
        read_extracts(spark, sources, ["previous"]), options.rules
    )
    return _publish_report(
        rename_columns(report, names), output, options, LAYOUTS["renamed"].headers
    )


@storage.tidy()
def publish_mapped_report(
    spark: SparkSession, sources: Sources, output: str, options: Options = Options()
) -> PublishedReport:
    """Publish the zero-filled, unclamped report, uppercasing all but four source headers."""
    report = reports.library_report(
        read_extracts(spark, sources, ["previous"]), options.rules
    )
    mapped = rename_columns(report, MAPPED_NAMES)
    return _publish_report(mapped, output, options, LAYOUTS["mapped"].headers)


@storage.tidy()
def publish_cohort_report(
    spark: SparkSession,
    sources: Sources,
    output: str,
    options: Options = Options(),
    year: str = COHORT_YEAR,
) -> PublishedReport:
    """Publish the report for one enrolled cohort, with `stage_counts` before and after filtering.

    All input columns are required.
    """
    extracts = read_extracts(spark, sources, ["cohort"], LAYOUTS["cohort"].required)
    return _publish_report(
        reports.cohort_report(extracts, year, options.rules),
        output,
        options,
        LAYOUTS["cohort"].headers,
        audit=lambda report: {
            "stage_counts": audits.count_rows(
                {
                    "applications_loaded": extracts.applications,
                    "applications_in_cohort": report,
                }
            )
        },
    )


@storage.tidy()
def publish_net_report(
    spark: SparkSession,
    sources: Sources,
    output: str,
    options: Options = Options(),
    year: str = "23-24",
) -> PublishedReport:
    """Publish the net fee report for one July-to-June cohort, with a `summary` table."""
    required_columns = {
        "applications": ("student_id", "application_date", "registration_code"),
        "agents": CELLS["agents"],
        "fees": (*ESSENTIAL_CELLS["fees"], *DEDUCTION_ENTRY),
    }
    extracts = read_extracts(spark, sources, list(DIALECTS), required_columns)
    source_headers = {
        name: original_header(name) for name in extracts.applications.columns
    }
    return _publish_report(
        reports.net_report(extracts, year, options.rules),
        output,
        options,
        source_headers
        | AGENT_HEADERS
        | DERIVED_HEADERS
        | DIALECTS["current"]
        | DIALECTS["cohort"],
        audit=lambda report: {"summary": reports.summarize_net_report(report)},
    )


@storage.tidy()
def publish_detail_report(
    spark: SparkSession, sources: Sources, output: str, options: Options = Options()
) -> PublishedReport:
    """Publish the transaction-level report, scoped by request if all inputs have a `request_id`.

    It is many times larger than the other layouts, so no workbooks are exported.
    """
    extracts = read_extracts(spark, sources, ["detail"])
    scope = ["request_id"] if all("request_id" in df.columns for df in extracts) else []
    report = reports.build_detail_report(extracts, scope)
    return _publish_report(report, output, replace(options, workbooks=False))


def handle_report_request(
    spark: SparkSession,
    root: str,
    applications_key: str,
    agents_key: str,
    fees_key: str,
    output: str | None = None,
) -> dict[str, str]:
    """Publish the zero-filled report for three inputs under `root`, writing to `root` by default.

    Returns `{"location": ...}` on success or `{"error": ...}` on failure, for callers that need a
    response rather than an exception.
    """
    keys = (applications_key, agents_key, fees_key)
    sources = Sources(*(posixpath.join(root, key) for key in keys))
    options = Options(workbook_name="final_report")
    try:
        report = publish_library_report(spark, sources, output or root, options)
    except Exception as exc:
        return {"error": str(exc)}
    return {"location": report.location}


@storage.tidy()
def publish_grouped_workbooks(
    report: DataFrame,
    location: str,
    group: str = "application_year",
    shard_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Publish a report as one set of workbooks per value of `group`; return the manifest.

    Rows with a blank value are grouped under '--'.
    """
    spark = report.sparkSession
    # Sheets keep the original value; only directory names and the manifest use the placeholder.
    headers = {
        "_cell" if name == group else name: header
        for name, header in resolve_export_headers(
            report.drop("row_id").columns, {}, {}
        ).items()
    }
    grouped = report.withColumns(
        {
            "_cell": F.col(group),
            group: blank_to_placeholder(F.col(group).cast("string")),
        }
    )
    with storage.staged(grouped) as table, publishing(spark, location) as staging_dir:
        files = export_workbooks(
            table, staging_dir, REPORT_NAME, headers, [group], shard_rows
        )
        manifest = _with_published_paths(files, location)
        manifest.write.parquet(posixpath.join(staging_dir, "manifest"))
    return storage.read_materialized(manifest, posixpath.join(location, "manifest"))


def _read_conformed_extract(
    spark: SparkSession, source: Source | str, kind: str
) -> DataFrame:
    return add_missing_columns(
        read_extract(spark, source, kind), missing_column_defaults(kind)
    )


def _publish_current(
    applications: DataFrame,
    students: DataFrame,
    join: reports.JoinFn,
    output: str,
    options: Options,
) -> PublishedReport:
    return _publish_report(
        reports.build_current_layout(
            applications, students, rules=options.rules, join=join
        ),
        output,
        options,
        audit=lambda report: {
            "stage_counts": audits.stage_counts(applications, students, report),
            "completeness": audits.compute_completeness(report, AGENT_COLUMNS),
        },
    )


def _with_published_paths(manifest: DataFrame, location: str) -> DataFrame:
    """Replace the manifest's relative `file` column with the full `path` under `location`."""
    path = F.concat(F.lit(posixpath.join(location, "")), "file")
    return manifest.withColumn("file", path).withColumnRenamed("file", "path")


def _publish_report(
    report: DataFrame,
    output: str,
    options: Options,
    headers: Mapping[str, str] | None = None,
    audit: Callable[[DataFrame], Mapping[str, DataFrame]] = lambda report: {},
) -> PublishedReport:
    """Materialize the report once, then publish it with workbooks and audits built from it."""
    spark = report.sparkSession
    location = posixpath.join(output, REPORT_FOLDER)
    headers = resolve_export_headers(
        report.drop("row_id").columns, headers or {}, options.header_map
    )
    with publishing(spark, location) as staging_dir:
        table = storage.store(report, posixpath.join(staging_dir, "table"))
        audit_tables = audit(table)
        run_concurrently(
            spark,
            lambda: _export_workbooks(table, staging_dir, location, headers, options),
            lambda: storage.write_tables(audit_tables, staging_dir),
        )
    published_rows = storage.read_materialized(
        report, posixpath.join(location, "table")
    )
    return PublishedReport(location, published_rows, list(audit_tables))


def _export_workbooks(
    table: DataFrame,
    staging_dir: str,
    location: str,
    headers: Mapping[str, str],
    options: Options,
) -> None:
    if not options.workbooks:
        return
    spark = table.sparkSession
    name = options.workbook_name
    manifest = export_workbooks(
        table, staging_dir, name, headers, shard_rows=options.shard_rows
    )
    _with_published_paths(manifest, location).write.parquet(
        posixpath.join(staging_dir, "manifest")
    )
    if not storage.exists(spark, posixpath.join(staging_dir, f"{name}.xlsx")):
        header_only = [(f"{name}.xlsx", empty_workbook(headers))]
        write_files(
            spark.createDataFrame(header_only, "path string, file_bytes binary"),
            staging_dir,
        )
