"""Queries that build, audit and archive reports from uploaded workbooks in each layout."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.uploads import ReportArchive, UploadedReports
from rollbook.operators.columns import move_columns_to_front
from rollbook.plans.intakes import with_request_tags
from rollbook.plans.layouts import LAYOUTS_BY_DIALECT, LAYOUTS
from rollbook.schemas import DIALECTS, INTAKE_KEYS, TAG_COLUMNS
from rollbook.sources.tables import read_table, read_workbook_table
from rollbook.storage import scratch_folder


def report_from_workbooks(
    spark: SparkSession, data_dir: str, dialects: Sequence[str] = ("current",)
) -> DataFrame:
    """Write a report workbook for each valid upload and return the rows with request tags."""
    workbooks, requests = _read_upload_tables(spark, data_dir)
    layouts = {"current": replace(LAYOUTS["current"], dialects=dialects)}
    report = _create_report_store(spark).publish(
        workbooks, requests, layouts, audited=False
    )["current"]
    return move_columns_to_front(
        with_request_tags(report, requests), ["request_id", "row_no", *TAG_COLUMNS]
    )


def report_any_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build upload reports using all header dialects, so columns with legacy headers are kept."""
    return report_from_workbooks(spark, data_dir, list(DIALECTS))


def report_layout_by_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each upload's report in the layout for its header dialect, casting values to strings."""
    workbooks, requests = _read_upload_tables(spark, data_dir)
    layout_reports = (
        report.select(
            "request_id",
            F.col("row_no").alias("line_no"),
            F.lit(layout).alias("layout"),
            F.array(*(F.col(name).cast("string") for name in report.columns[2:])).alias(
                "cells"
            ),
        )
        for layout, report in _create_report_store(spark)
        .publish(workbooks, requests, LAYOUTS_BY_DIALECT)
        .items()
    )
    tagged = with_request_tags(
        reduce(DataFrame.union, layout_reports), requests, INTAKE_KEYS
    )
    return move_columns_to_front(tagged, ["request_id", "line_no", *INTAKE_KEYS])


def report_mapped_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each upload's zero-filled, unclamped report with a header mapping applied."""
    layouts = {"mapped": LAYOUTS["mapped"]}
    return _create_report_store(spark).publish(
        *_read_upload_tables(spark, data_dir), layouts, audited=False
    )["mapped"]


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's row count per pipeline stage and its number of rows with an agent."""
    store = _create_report_store(spark)
    store.publish(
        *_read_upload_tables(spark, data_dir), {"current": LAYOUTS["current"]}
    )
    return store.audit.read()


def report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all report versions in two batches, older uploads first, and return the manifest."""
    workbooks, requests = _read_upload_tables(spark, data_dir)
    median_id = workbooks.agg(F.percentile_approx("workbook_id", 0.5)).first()[0] or 0
    archive = ReportArchive(spark, scratch_folder(spark, "report-archive"))
    for batch_filter in (
        F.col("workbook_id") <= median_id,
        F.col("workbook_id") > median_id,
    ):
        archive.add(workbooks.filter(batch_filter), requests)
    return archive.manifest.read()


def _read_upload_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_workbook_table(spark, data_dir), read_table(
        spark, data_dir, "report_requests"
    )


def _create_report_store(spark: SparkSession) -> UploadedReports:
    return UploadedReports(spark, scratch_folder(spark, "uploaded-reports"))
