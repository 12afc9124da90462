"""Data quality profiles and audits of the three extracts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import blank_to_null
from rollbook.jobs.ledger import publish_cleared_ledger
from rollbook.jobs.quality import publish_quarantine
from rollbook.operators import profiling
from rollbook.operators.columns import cast_columns
from rollbook.plans import applications as application_plans
from rollbook.plans import audits
from rollbook.plans.fees import compare_fee_rules
from rollbook.schemas import CELL_TYPES, CELLS
from rollbook.sources.tables import read_extract_tables, read_table
from rollbook.storage import scratch_folder

# The column in each extract that is most likely to be skewed.
MONITORED_KEYS = {
    "fees": "student_id",
    "applications": "agency_code",
    "agents": "assisting_code",
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts, value range and storage hints for each typed data column."""
    raw_tables = _read_raw_columns(spark, data_dir).items()
    return profiling.profile_columns(
        {table: cast_columns(df, CELL_TYPES) for table, df in raw_tables}
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each raw data column."""
    return profiling.sketch_columns(_read_raw_columns(spark, data_dir))


def heavy_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find student ids and agency codes that account for at least `share` of their column."""
    heavy_hitters = (
        profiling.find_heavy_hitters(
            read_table(spark, data_dir, table), blank_to_null(key), share
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*")
        for table, key in MONITORED_KEYS.items()
    )
    return reduce(DataFrame.union, heavy_hitters)


def quarantine_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that would silently be cast to null, and quarantine their rows."""
    extracts = read_extract_tables(spark, data_dir)
    return publish_quarantine(extracts, scratch_folder(spark, "quarantine"))


def student_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each student's rows in the three extracts and reconcile enrolment with billing."""
    return audits.reconcile_students(read_extract_tables(spark, data_dir))


def repeated_fee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger entries within each request."""
    return audits.repeated_entries(read_table(spark, data_dir, "fees"))


def repeated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that duplicate an earlier row in the same request under a new row id."""
    return audits.repeated_applications(read_table(spark, data_dir, "applications"))


def recoverable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match malformed student ids to the most likely known student."""
    return audits.find_recoverable_ids(read_extract_tables(spark, data_dir))


def dedupe_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who lose an agency code when deduplicated to their first agent record."""
    return audits.find_discarded_agent_codes(read_table(spark, data_dir, "agents"))


def agent_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications whose reported agent may be wrong, with the conflict type."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    return audits.find_agent_conflicts(applications, agents)


def fee_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students whose commission differs between fee rules."""
    return compare_fee_rules(read_table(spark, data_dir, "fees"))


def clear_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with reversed charges and the reported commission based on those charges."""
    fees = read_table(spark, data_dir, "fees")
    return publish_cleared_ledger(fees, scratch_folder(spark, "ledger"))


def upload_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both inference rules' formats and parsed cell counts per upload and date column."""
    return application_plans.audit_upload_date_formats(
        read_table(spark, data_dir, "applications")
    )


def _read_raw_columns(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table: read_table(spark, data_dir, table).select(*columns)
        for table, columns in CELLS.items()
    }
