"""Queries that read, validate and normalise uploaded workbooks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import recode
from rollbook.jobs import workbooks as jobs
from rollbook.operators import sheets
from rollbook.plans import headers
from rollbook.plans.uploads import read_sheets_by_kind
from rollbook.rules import DEFAULT_RULES
from rollbook.schemas import (
    HEADERS,
    ZERO_FILLED_IDS,
    missing_column_defaults,
    header_candidates,
)
from rollbook.sources.tables import read_table, read_workbook_table
from rollbook.sources.workbooks import read_sheets
from rollbook.storage import scratch_folder

# Mappings from source sheet headers to report headers.
REPORT_HEADERS = {
    "AGENCY CODE": "AGENT_CODE",
    "DOMICILE DESC": "COUNTRY_OF_DOMICILE",
    "RESD_DESC": "RESIDENCY_DESCRIPTION",
    "LEVL_CODE": "LEVEL",
}
MERGED_REPORT_HEADERS = {
    "ENTRY TERM": "ENTRY_TERM",
    **REPORT_HEADERS,
    "PROGRAM": "PROGRAMME_NAME",
    "PROGRAM DESCRIPTION": "PROGRAMME_NAME",
}
# Candidate source headers for three report columns, in priority order.
FALLBACK_HEADERS = {
    "country_of_domicile": ("COUNTRY_OF_DOMICILE", "DOMICILE DESC"),
    "residency_description": (
        "RESIDENCY_DESCRIPTION",
        "RESD_DESC",
        "Residence_Description",
    ),
    "level": ("LEVEL", "LEVL_CODE"),
}


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of each readable workbook with its row, column and header."""
    return jobs.publish_cells(
        read_workbook_table(spark, data_dir), scratch_folder(spark, "cells")
    )


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected headers are present or missing per workbook, with close matches."""
    workbooks = read_workbook_table(spark, data_dir).select(
        "workbook_id", "kind", "file_bytes"
    )
    return headers.audit_headers(read_sheets(workbooks, with_rows=False))


def detect_header_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header dialect of each applications workbook."""
    return headers.detect_dialects(
        _load_sheets(spark, data_dir, "applications", with_rows=False)
    )


def filter_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolled entries in each fees workbook under both enrolment rules."""
    return headers.count_enrolled_entries(_load_sheets(spark, data_dir, "fees"))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine expected fee columns as raw values, using null for missing columns."""
    return sheets.select_columns_by_header(
        _load_sheets(spark, data_dir, "fees"), header_candidates("fees")
    )


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the expected agent columns, filling missing text columns with the placeholder."""
    agents = _load_sheets(spark, data_dir, "agents")
    return sheets.select_columns_by_header(
        agents, header_candidates("agents"), missing_column_defaults("agents")
    )


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all applications workbooks into one typed table, with defaults for missing columns."""
    workbooks = read_workbook_table(spark, data_dir)
    output_dir = scratch_folder(spark, "load")
    return jobs.load_workbooks(
        workbooks, "applications", HEADERS["applications"], output_dir
    )


def load_agents_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load agent workbooks that have all expected columns into one table with zero-filled IDs."""
    workbooks = read_workbook_table(spark, data_dir)
    output_dir = scratch_folder(spark, "load")
    return jobs.load_workbooks(
        workbooks, "agents", HEADERS["agents"], output_dir, ZERO_FILLED_IDS, strict=True
    )


def unify_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load applications workbooks of all dialects into one persisted, typed table."""
    table = jobs.UnifiedApplicationsTable(
        spark, scratch_folder(spark, "unified-applications")
    )
    table.load(read_workbook_table(spark, data_dir))
    return table.rows.read()


def rename_exact(
    spark: SparkSession, data_dir: str, names: Mapping[str, str] = REPORT_HEADERS
) -> DataFrame:
    """Return application cells with renamed headers, rejecting workbooks with header collisions."""
    workbooks = read_workbook_table(spark, data_dir)
    output_dir = scratch_folder(spark, "rename")
    return jobs.publish_renamed_cells(workbooks, "applications", names, output_dir)


def rename_keep_target(
    spark: SparkSession, data_dir: str, names: Mapping[str, str] = REPORT_HEADERS
) -> DataFrame:
    """Return application cells with renamed headers; existing target columns take precedence."""
    applications = _load_sheets(spark, data_dir, "applications")
    return sheets.explode_sheet_cells(sheets.rename_keep_target(applications, names))


def rename_coalesce(
    spark: SparkSession, data_dir: str, names: Mapping[str, str] = MERGED_REPORT_HEADERS
) -> DataFrame:
    """Rename loosely matched application headers, filling blank target cells from the source."""
    applications = _load_sheets(spark, data_dir, "applications")
    return sheets.explode_sheet_cells(sheets.rename_coalesce(applications, names))


def column_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select country, residency and level from each workbook's highest-priority matching column."""
    applications = sheets.select_columns_by_header(
        _load_sheets(spark, data_dir, "applications"), FALLBACK_HEADERS
    )
    return applications.withColumn("level", recode("level", DEFAULT_RULES.level_names))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload's three workbooks can produce a report, recording the first error."""
    return jobs.publish_request_checks(
        read_workbook_table(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
        scratch_folder(spark, "request-checks"),
    )


def _load_sheets(
    spark: SparkSession, data_dir: str, kind: str, with_rows: bool = True
) -> DataFrame:
    return read_sheets_by_kind(
        read_workbook_table(spark, data_dir), kind, with_rows
    ).drop("request_id")
