"""Queries for individual pipeline steps, used to trace report values back to the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, text
from rollbook.operators import columns, joins
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.operators.ordering import add_row_number
from rollbook.plans import fees as ledger
from rollbook.plans.agents import (
    AGENT_COLUMNS,
    POST_APP_AGENT_COLUMNS,
    AGENT_RECORD_COLUMNS,
    resolve_agent,
    join_agent_records,
)
from rollbook.plans.applications import (
    LABEL_COLUMNS,
    classify,
    filter_enrolled_cohort,
    with_typed_id,
)
from rollbook.rules import DEFAULT_RULES
from rollbook.schemas import CELL_TYPES, ZERO_FILLED_NUMBERS, TypeMap
from rollbook.sources.tables import read_extract_tables, read_table


def cast_columns(
    spark: SparkSession, data_dir: str, types: TypeMap = CELL_TYPES
) -> DataFrame:
    """Return raw and cast numeric fee columns. By default, unparseable values become null."""
    fees = read_table(spark, data_dir, "fees")
    columns_to_cast = columns.get_present_columns(fees, types)
    raw_columns = (F.col(name).alias(f"raw_{name}") for name in columns_to_cast)
    return columns.cast_columns(
        fees.select("request_id", *raw_columns, *columns_to_cast), types
    )


def cast_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fee columns using the legacy rule, where unparseable values become 0."""
    return cast_columns(spark, data_dir, ZERO_FILLED_NUMBERS)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse application and decision dates and derive August- and July-start academic years."""
    applications = read_table(spark, data_dir, "applications")
    raw_dates = applications.select("row_id", "application_date", "decision_date")
    return columns.cast_columns(raw_dates, CELL_TYPES).withColumns(
        {
            "academic_year": dates.academic_year("application_date"),
            "academic_year_short": dates.academic_year_short("application_date"),
        }
    )


def fill_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the agency and residency columns and replace blank values with the placeholder."""
    text_columns = ("agency_code", "agency_name", "resd_desc")
    blank_count = sum(text.is_blank(name).cast("int") for name in text_columns).alias(
        "blank_cells"
    )
    applications = read_table(spark, data_dir, "applications")
    return columns.fill_placeholder(
        applications.select("row_id", *text_columns, blank_count), text_columns
    )


def classify_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the academic year, course flags, pathway and study level of each application."""
    return classify(read_table(spark, data_dir, "applications")).select(
        "row_id", *LABEL_COLUMNS, "level"
    )


def filter_cohort(
    spark: SparkSession, data_dir: str, year: str = "2023-24"
) -> DataFrame:
    """Return the enrolled applications for the given academic year."""
    applications = read_table(spark, data_dir, "applications")
    return filter_enrolled_cohort(applications, year, DEFAULT_RULES.first_month)


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application a 1-based line number within its request, in file order."""
    applications = read_table(spark, data_dir, "applications").select(
        "request_id", "row_id"
    )
    return add_row_number(applications, ["request_id"], "row_id", "line_no")


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate agent records by student, keeping the first in file order."""
    agents = read_table(spark, data_dir, "agents").drop("received_at")
    deduplicated = keep_first_per_key(with_typed_id(agents), ["student_id"], "row_id")
    return columns.move_columns_to_front(deduplicated, ["row_id"])


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application's agency columns to the student's first agent record."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    return join_agent_records(applications, agents).select(
        "row_id",
        "student_id",
        "agency_code",
        "agency_name",
        "agent_row_id",
        *AGENT_RECORD_COLUMNS,
    )


def resolve_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the agent and its source system for each application."""
    resolved = resolve_agent(join_lookup(spark, data_dir))
    return resolved.select(
        "row_id", "student_id", *AGENT_COLUMNS, *POST_APP_AGENT_COLUMNS
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each application's agent and drop the columns used to derive it."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    helper_columns = (
        "agency_code",
        "agency_name",
        "assisting_code",
        "assisting_name",
        "agent_row_id",
    )
    return resolve_agent(join_agent_records(applications, agents)).drop(*helper_columns)


def front_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `drop_columns` output with agent and student columns first, as in the report."""
    return columns.move_columns_to_front(
        drop_columns(spark, data_dir), [*AGENT_COLUMNS, "student_id"]
    )


def join_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to all agent records with the same request and student."""
    applications, agents, _ = map(with_typed_id, read_extract_tables(spark, data_dir))
    join_keys = ["request_id", "student_id"]
    agent_records = agents.select(
        *join_keys, F.col("row_id").alias("agent_row_id"), *AGENT_RECORD_COLUMNS
    )
    return joins.salted_join(
        applications.select(*join_keys, "row_id"), agent_records, join_keys
    )


def fee_metrics_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuition, scholarship, deposit and non-negative commission per enrolled student."""
    return ledger.compute_fee_metrics(read_table(spark, data_dir, "fees")).drop(
        "fee_rows"
    )


def fee_metrics_unclamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fee metrics using the legacy rule, which allows negative commission."""
    fees = read_table(spark, data_dir, "fees")
    return ledger.compute_fee_metrics(fees, ledger.UNCLAMPED_FEE_RULE).drop("fee_rows")


def join_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to the student's four fee amounts, filling missing values with 0."""
    applications, _, fees = read_extract_tables(spark, data_dir)
    return ledger.with_fee_amounts(applications.select("row_id", "student_id"), fees)


def filter_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries used to compute net fees."""
    return ledger.filter_deduction_entries(read_table(spark, data_dir, "fees"))


def net_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's maximum deductions-account charge, total deductions and net amount."""
    return ledger.compute_net_fees(read_table(spark, data_dir, "fees"))
