"""Machine learning queries for predictions, segmentation and header suggestions."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.learning import anomalies, header_mapping, propensity, segments, tuition
from rollbook.sources.tables import read_extract_tables, read_table, read_workbook_table
from rollbook.storage import scratch_folder

# Models are trained on applications before this date and score the remaining ones.
CUTOFF = "2024-08-01"


def enrolment_propensity(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the enrolment probability of each recent application."""
    applications = read_table(spark, data_dir, "applications")
    return propensity.publish_propensities(
        applications, cutoff, scratch_folder(spark, "model")
    )


def tuition_estimate(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Estimate the expected tuition for each recent applicant."""
    applications, _, fees = read_extract_tables(spark, data_dir)
    output_dir = scratch_folder(spark, "model")
    return tuition.publish_tuition_estimates(applications, fees, cutoff, output_dir)


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agencies into five segments by applicant mix and enrolment rate."""
    applications, agents, _ = read_extract_tables(spark, data_dir)
    agency_shares = segments.compute_agency_shares(applications, agents)
    return segments.publish_segments(agency_shares, scratch_folder(spark, "model"))


def fee_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank enrolled students by ledger anomaly score, for review before commission is paid."""
    applications, _, fees = read_extract_tables(spark, data_dir)
    return anomalies.publish_anomaly_scores(
        applications, fees, scratch_folder(spark, "model")
    )


def suggest_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely target column for each unrecognised workbook column."""
    workbooks = read_workbook_table(spark, data_dir)
    return header_mapping.publish_header_suggestions(
        workbooks, scratch_folder(spark, "model")
    )
