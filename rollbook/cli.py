"""Command-line interface. See `python -m rollbook --help`."""

import argparse
import inspect
import json
import posixpath
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook import storage
from rollbook.jobs import bundles as bundle_jobs
from rollbook.jobs import events, ledger
from rollbook.jobs import reports as report_jobs
from rollbook.jobs.uploads import ReportArchive, UploadedReports
from rollbook.plans import layouts
from rollbook.plans.bundles import FILES_PER_BUNDLE
from rollbook.queries import (
    analytics,
    bundles,
    effects,
    learning,
    quality,
    reports,
    steps,
    streams,
    uploads,
    workbooks,
)
from rollbook.rules import DATE_RULES, DEFAULT_RULES, Rules
from rollbook.schemas import DIALECTS, KINDS, TABLE_SCHEMAS
from rollbook.session import build_session
from rollbook.sinks.publish import publish_table
from rollbook.sources.extracts import Source, Sources, read_extract
from rollbook.sources.files import read_payloads
from rollbook.sources.tables import read_table
from rollbook.sources.workbooks import read_workbook_folder
from rollbook.streaming import aggregates, deliveries
from rollbook.streaming.backfill import backfill
from rollbook.streaming.report import ReportStream

LAYOUTS = {
    "current": report_jobs.publish_current_report,
    "previous": report_jobs.publish_previous_report,
    "library": report_jobs.publish_library_report,
    "renamed": report_jobs.publish_renamed_report,
    "mapped": report_jobs.publish_mapped_report,
    "cohort": report_jobs.publish_cohort_report,
    "net": report_jobs.publish_net_report,
    "detail": report_jobs.publish_detail_report,
}
# Maps each streaming job name to its class and the static table it requires, if any.
STREAMS = {
    "report": (ReportStream, None),
    "fee-metrics": (aggregates.FeeMetricsStream, None),
    "first-agent": (aggregates.FirstAgentStream, None),
    "weekly-applications": (aggregates.WeeklyApplicationsStream, None),
    "load-quality": (aggregates.LoadQualityStream, "report_requests"),
    "uploads": (deliveries.UploadedReportStream, "report_requests"),
    "bundles": (deliveries.BundleMergeStream, "bundles"),
}
QUERIES = {
    name: query
    for module in (
        reports,
        uploads,
        workbooks,
        bundles,
        quality,
        analytics,
        learning,
        streams,
        steps,
        effects,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@storage.tidy()
def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input, print a one-line error and return exit code 1."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(build_session(arguments.master), arguments)
    except (ValueError, FileNotFoundError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build a report from three extracts, or from applications and a precomputed students table."""
    if arguments.year and arguments.layout not in ("cohort", "net"):
        raise ValueError("--year applies only to the cohort and net layouts")
    sources = Sources(*(_get_source(arguments, kind) for kind in KINDS))
    options = report_jobs.Options(
        _rules(arguments),
        workbooks=not arguments.table_only,
        header_map=arguments.header_map,
    )
    if arguments.students:
        if arguments.layout != "current" or sources.agents or sources.fees:
            raise ValueError(
                "--students stands for --agents and --fees, in the current layout"
            )
        report = report_jobs.publish_report_from_students(
            spark, sources.applications, arguments.students, arguments.output, options
        )
    elif all(sources):
        year_kwargs = {"year": arguments.year} if arguments.year else {}
        report = LAYOUTS[arguments.layout](
            spark, sources, arguments.output, options, **year_kwargs
        )
    else:
        raise ValueError("a report needs --agents and --fees, or else --students")
    print(report.location)
    for name in report.audits:
        report.audit(name).show(truncate=False)


def _students(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Precompute each student's agent and fees for repeated runs of `report --students`."""
    sources = (_get_source(arguments, kind) for kind in ("agents", "fees"))
    report_jobs.publish_students(
        spark, *sources, arguments.output, arguments.rules, arguments.buckets
    )


def _clear(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Offset reversals against their matching charges in the fee ledger."""
    fees_df = read_extract(
        spark, _get_source(arguments, "fees"), "fees", required=ledger.REQUIRED_COLUMNS
    )
    ledger.publish_cleared_ledger(fees_df, arguments.output).show()


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish each bucket's report from the workbooks listed in events, and write the responses."""
    events_df = spark.read.parquet(arguments.events)
    responses_df = events.process_report_events(
        events_df, arguments.store, _rules(arguments)
    )
    publish_table(responses_df, arguments.output).groupBy("status_code").count().show()


def _uploads(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build one report workbook per request from its three uploaded workbooks."""
    if arguments.dialects and arguments.layout != "current":
        raise ValueError("--dialects applies only to the current layout")
    overrides = {"header_map": arguments.header_map}
    if arguments.dialects:
        overrides["dialects"] = arguments.dialects
    layout_names = (
        layouts.LAYOUTS_BY_DIALECT
        if arguments.layout == "by-dialect"
        else [arguments.layout]
    )
    selected_layouts = {
        name: replace(layouts.LAYOUTS[name], **overrides) for name in layout_names
    }
    location = posixpath.join(arguments.output, "request_reports")
    store = UploadedReports(spark, location, _rules(arguments))
    store.publish(*_read_upload_tables(spark, arguments), selected_layouts)
    print(location)


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive a numbered version of a request's report for each new workbook that produces one."""
    ReportArchive(spark, arguments.output, _rules(arguments)).add(
        *_read_upload_tables(spark, arguments)
    )


def _read_upload_tables(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    requests_df = _table(spark, "report_requests", arguments.requests)
    if arguments.folder:
        return read_workbook_folder(spark, arguments.folder), requests_df
    return _table(spark, "workbooks", arguments.table), requests_df


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge bundles of text, CSV or JSON files."""
    if arguments.folder:
        files_df = read_payloads(spark.read.parquet(arguments.files), arguments.folder)
    else:
        files_df = _table(spark, "bundle_files", arguments.files)
    requests_df = _table(spark, "bundles", arguments.bundles)
    requests_df = requests_df.fillna({"destination": arguments.default_destination})
    output = arguments.output
    bundle_size = arguments.files_per_bundle
    if arguments.store:
        responses_df = bundle_jobs.upload_bundles(
            requests_df, files_df, arguments.store, bundle_size
        )
        publish_table(responses_df, posixpath.join(output, "answers")).show()
    elif arguments.as_files:
        store = bundle_jobs.ObjectStore(
            spark, posixpath.join(output, bundle_jobs.STORE_FOLDER)
        )
        store.add(requests_df, files_df, bundle_size).show()
    else:
        bundle_jobs.publish_merged_bundles(
            requests_df, files_df, output, bundle_size
        ).drop("content").show()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in INBOX/<table>/."""
    job_class, static_table = STREAMS[arguments.job]
    if static_table and not arguments.fixed_table:
        raise ValueError(f"this job needs the {static_table} table as --fixed-table")
    static_dfs = (
        [_table(spark, static_table, arguments.fixed_table)] if static_table else []
    )
    job = job_class(spark, arguments.state, *static_dfs)
    if arguments.backfill:
        history = {
            name: read_table(spark, arguments.backfill, name) for name in job.inputs
        }
        backfill(
            job, history, arguments.inbox, files_per_batch=arguments.files_per_batch
        )
    job.start(
        arguments.inbox, arguments.files_per_batch, arguments.every
    ).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query against a folder containing the standard tables."""
    result_df = QUERIES[arguments.name](spark, arguments.data)
    (
        publish_table(result_df, arguments.output) if arguments.output else result_df
    ).show()


def _get_source(arguments: argparse.Namespace, kind: str) -> Source | str | None:
    location = getattr(arguments, kind)
    return (
        Source(location, arguments.format)
        if location and arguments.format
        else location
    )


def _rules(arguments: argparse.Namespace) -> Rules:
    overrides = {
        "date_rule": arguments.date_rule,
        "date_formats": arguments.date_formats,
    }
    return replace(
        arguments.rules, **{name: value for name, value in overrides.items() if value}
    )


def _table(spark: SparkSession, name: str, location: str | None) -> DataFrame:
    if location is None:
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)


def _json_file_type(factory: Callable[..., object]) -> Callable[[str], object]:
    """Return an argparse type that loads a JSON file and passes it to `factory` as kwargs."""

    def read(path: str) -> object:
        try:
            return factory(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as exc:
            raise argparse.ArgumentTypeError(str(exc)) from exc

    return read


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    rules_kwargs = {
        "type": _json_file_type(Rules),
        "default": DEFAULT_RULES,
        "help": "JSON file of code lists",
    }
    header_map_kwargs = {
        "type": _json_file_type(dict),
        "default": {},
        "help": "JSON file of headers to rename",
    }

    def add_extract_arguments(subparser: argparse.ArgumentParser, *kinds: str) -> None:
        for kind in kinds:
            subparser.add_argument(f"--{kind}", required=True, help="file or folder")
        subparser.add_argument(
            "--format", help="of the inputs, if their extensions do not tell"
        )
        subparser.add_argument("--output", required=True)

    report = add_command("report", _report)
    add_extract_arguments(report, "applications")
    report.add_argument("--agents", help="file or folder")
    report.add_argument("--fees", help="file or folder")
    report.add_argument(
        "--students", help="the output of `students`, for --agents and --fees"
    )
    report.add_argument("--layout", choices=LAYOUTS, default="current")
    report.add_argument("--year", help="academic year, such as 2023-24")
    report.add_argument("--table-only", action="store_true", help="write no workbooks")
    report.add_argument("--header-map", **header_map_kwargs)

    students = add_command("students", _students)
    add_extract_arguments(students, "agents", "fees")
    students.add_argument(
        "--buckets", type=int, help="by default one per shuffle partition"
    )
    students.add_argument("--rules", **rules_kwargs)

    add_extract_arguments(add_command("clear", _clear), "fees")

    serve = add_command("serve", _serve)
    event_columns = ", ".join(["request_id", "bucket", *events.INPUT_KEYS])
    serve.add_argument("--events", required=True, help=f"a table of {event_columns}")
    serve.add_argument(
        "--store", required=True, help="a scheme such as s3a://, or a folder"
    )
    serve.add_argument("--output", required=True, help="for the table of answers")

    latest = add_command("uploads", _uploads)
    archive = add_command("archive", _archive)
    for upload_parser in (latest, archive):
        source_group = upload_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--table", help="the workbooks table")
        source_group.add_argument("--folder", help="holds <request id>/<kind>.xlsx")
        upload_parser.add_argument(
            "--requests", help="the report_requests table, for the tags"
        )
        upload_parser.add_argument("--output", required=True)
    for subparser in (report, serve, latest, archive):
        subparser.add_argument("--rules", **rules_kwargs)
        subparser.add_argument(
            "--date-rule", choices=DATE_RULES, help="how a date's format is chosen"
        )
        subparser.add_argument(
            "--date-formats", nargs="+", help="in order, such as MM/dd/yyyy"
        )
    latest.add_argument(
        "--layout", choices=[*layouts.LAYOUTS, "by-dialect"], default="current"
    )
    latest.add_argument(
        "--dialects", nargs="+", choices=DIALECTS, help="headers to recognise"
    )
    latest.add_argument("--header-map", **header_map_kwargs)

    merge = add_command("merge", _merge)
    merge.add_argument("--bundles", required=True, help="the bundles table")
    merge.add_argument("--files", required=True, help="the bundle_files table")
    merge.add_argument(
        "--folder", help="holds the files, if --files has a path for a payload"
    )
    merge.add_argument("--output", required=True)
    merge.add_argument(
        "--default-destination", default="", help="for bundles that name none"
    )
    merge.add_argument("--files-per-bundle", type=int, default=FILES_PER_BUNDLE)
    target_group = merge.add_mutually_exclusive_group()
    target_group.add_argument(
        "--as-files", action="store_true", help="store named files, not a table"
    )
    target_group.add_argument(
        "--store", help="upload to each bundle's own bucket here, such as s3a://"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--state", required=True, help="holds the job's tables and progress"
    )
    stream.add_argument("--fixed-table", help="the report_requests or bundles table")
    stream.add_argument(
        "--backfill", metavar="DATA", help="first deliver the tables stored here"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    query = add_command(
        "query",
        _query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="holds <table>.parquet")
    query.add_argument("--output", help="publish the result here as Parquet")
    return parser
