"""Queries that summarise each cleaning rule's distinct inputs and outputs, with row counts.

Use them to validate a rule or code list against a new extract before relying on the report.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, text
from rollbook.functions.numbers import money, null_to_zero, whole_number
from rollbook.operators.columns import cast_columns
from rollbook.operators.joins import null_safe_join
from rollbook.plans import fees as ledger
from rollbook.plans.agents import resolve_agent, join_agent_records
from rollbook.plans.applications import pathway_label, programme_flag, with_typed_id
from rollbook.rules import DEFAULT_RULES, DEPOSIT_ENTRY, REDUCTION_ENTRY, TUITION_ENTRY
from rollbook.schemas import CELL_TYPES, CELLS
from rollbook.sources.tables import read_extract_tables, read_table


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each representation of a missing value per applications column."""
    return _count_by_all_columns(
        _unpivot_applications(spark, data_dir).filter(text.is_blank("raw_value"))
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application cells changed by stripping whitespace, by raw and stripped value."""
    cells = _unpivot_applications(spark, data_dir).withColumn(
        "stripped", text.strip("raw_value")
    )
    return _count_by_all_columns(cells.filter(F.col("stripped") != F.col("raw_value")))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by level code and the report level it maps to."""
    level = text.recode("levl_code", DEFAULT_RULES.level_names).alias("level")
    return _count_by_all_columns(
        read_table(spark, data_dir, "applications").select("levl_code", level)
    )


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by programme, level and course flags to reveal gaps in the code lists."""
    flags = _read_typed_applications(spark, data_dir).select(
        "program_code",
        "levl_code",
        programme_flag(DEFAULT_RULES.pre_sessional_programmes).alias(
            "pres_sessional_course"
        ),
        programme_flag(DEFAULT_RULES.summer_school_programmes).alias("summer_school"),
    )
    return _count_by_all_columns(flags)


def conditional_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by on-campus value and derived pathway label."""
    applications = read_table(spark, data_dir, "applications")
    return _count_by_all_columns(
        applications.select("oncampus", pathway_label().alias("pathway"))
    )


def academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application date range and count per academic year starting in August."""
    return _summarize_by_academic_year(
        spark, data_dir, dates.academic_year("application_date")
    )


def academic_year_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application date range and count per academic year starting in July."""
    return _summarize_by_academic_year(
        spark, data_dir, dates.academic_year_short("application_date")
    )


def first_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair of application and agent record agency codes, with the resolved code."""
    return _count_by_all_columns(
        _resolve_application_agents(spark, data_dir).select(
            "agency_code", "assisting_code", "agent_code"
        )
    )


def value_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by request and the source system of their agent code."""
    return _count_by_all_columns(
        _resolve_application_agents(spark, data_dir).select(
            "request_id", "agent_source"
        )
    )


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zeros in each report amount column and how many of them are filled nulls."""
    applications, _, fees = read_extract_tables(spark, data_dir)
    fee_metrics = ledger.compute_fee_metrics(ledger.filter_priced_entries(fees))
    joined_df = null_safe_join(with_typed_id(applications), fee_metrics, ["student_id"])
    return (
        joined_df.unpivot([], list(ledger.AMOUNT_COLUMNS), "column_name", "amount")
        .groupBy("column_name")
        .agg(
            F.count_if(null_to_zero("amount") == 0).alias("zeros"),
            F.count_if(F.col("amount").isNull()).alias("filled"),
        )
    )


def tuition_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tuition entries per enrolled student; the report uses the maximum."""
    return _entries(read_table(spark, data_dir, "fees"), TUITION_ENTRY)


def scholarship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reductions per enrolled student; the scholarship is the maximum's absolute value."""
    reductions = _entries(read_table(spark, data_dir, "fees"), REDUCTION_ENTRY)
    return reductions.withColumn("scholarship", null_to_zero(F.abs("highest")))


def presessional_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pre-sessional deposits per enrolled student; the report uses the maximum."""
    is_pre_sessional = whole_number(F.col("program_code")).isin(
        *DEFAULT_RULES.pre_sessional_programmes
    )
    return _entries(
        read_table(spark, data_dir, "fees").filter(is_pre_sessional), DEPOSIT_ENTRY
    )


def _count_by_all_columns(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("applications"))


def _read_typed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_columns(read_table(spark, data_dir, "applications"), CELL_TYPES)


def _unpivot_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    applications = read_table(spark, data_dir, "applications")
    return applications.unpivot(
        [], list(CELLS["applications"]), "column_name", "raw_value"
    )


def _resolve_application_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    applications, agents, _ = read_extract_tables(spark, data_dir)
    return resolve_agent(join_agent_records(applications, agents))


def _summarize_by_academic_year(
    spark: SparkSession, data_dir: str, year: Column
) -> DataFrame:
    return (
        _read_typed_applications(spark, data_dir)
        .groupBy(year.alias("academic_year"))
        .agg(
            F.min("application_date").alias("first_application"),
            F.max("application_date").alias("last_application"),
            F.count("*").alias("applications"),
        )
    )


def _entries(fees: DataFrame, entry_filter: Mapping[str, str]) -> DataFrame:
    amount = money(F.col("amount"))
    return (
        with_typed_id(
            ledger.filter_enrolled_entries(fees).filter(
                ledger.matches_entry(entry_filter)
            )
        )
        .filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count("*").alias("entries"),
            F.min(amount).alias("lowest"),
            F.max(amount).alias("highest"),
        )
    )
