"""Commission, agency and admissions metrics based on the current report's rules."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import admissions, agencies, commission, month_end, reversals
from rollbook.sinks.publish import publish_table
from rollbook.sources.tables import read_extract_tables, read_table
from rollbook.storage import scratch_folder


def agent_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals per agency and academic year, counting each enrolled student once."""
    statement = commission.build_commission_statement(
        _load_credited_students(spark, data_dir)
    )
    return publish_table(statement, scratch_folder(spark, "statement"))


def commission_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accruals and clawbacks of each agency's commissionable income by month received."""
    return month_end.compute_month_end_balances(read_extract_tables(spark, data_dir))


def commission_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's commissionable income before and after netting out reversals."""
    return reversals.compute_commission_after_reversals(
        read_extract_tables(spark, data_dir)
    )


def agent_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's student count and income with the previous year."""
    return commission.compute_year_on_year(_load_credited_students(spark, data_dir))


def top_agents_by_domicile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five agencies by commissionable income for each country."""
    return commission.rank_agents_by_country(_load_credited_students(spark, data_dir))


def post_app_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the students and income transferred to an agency appointed after application."""
    return commission.summarize_agency_transfers(
        _load_credited_students(spark, data_dir)
    )


def contested_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students credited to multiple agencies and the amount that would be overpaid."""
    return commission.find_multi_agency_students(read_extract_tables(spark, data_dir))


def agent_payment_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each agency's commissionable income its students have paid to date."""
    return commission.compute_payment_coverage(
        _load_credited_students(spark, data_dir), read_table(spark, data_dir, "fees")
    )


def commission_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate commission quantiles per study level and fee residency."""
    applications, _, fees = read_extract_tables(spark, data_dir)
    return commission.estimate_commission_quantiles(applications, fees)


def agency_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agency codes into connected components linked by shared names."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    return agencies.alias_groups(applications, agents)


def commission_by_agency_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commissionable income per alias group, summed over all of its agency codes."""
    groups = agency_alias_groups(spark, data_dir)
    return commission.aggregate_income_by_group(
        _load_credited_students(spark, data_dir), groups
    )


def similar_agency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agency names that differ only by a typo."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    return agencies.similar_names(applications, agents)


def enrolment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, applicants and enrolments by year, faculty and level, with subtotals."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    return admissions.build_enrolment_rollup(applications, agents)


def decision_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from application to decision per faculty and academic year."""
    return admissions.compute_decision_turnaround(
        read_table(spark, data_dir, "applications")
    )


def agent_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants per agency, by year and overall, from persisted sketches."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    sketches = admissions.build_applicant_sketches(applications, agents)
    return admissions.estimate_distinct_applicants(
        publish_table(sketches, scratch_folder(spark, "reach"))
    )


def _load_credited_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return commission.attribute_students_to_agents(read_extract_tables(spark, data_dir))
