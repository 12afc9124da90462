"""Tests that every query expressible in plain SQL matches its reference SQL."""

import pytest

from rollbook.queries import (
    analytics,
    analytics_sql,
    bundles,
    bundles_sql,
    dates_sql,
    effects,
    effects_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    reports.report_current: reports_sql.CURRENT_REPORT,
    reports.report_stored_students: reports_sql.CURRENT_REPORT,
    reports.report_resent_intakes: reports_sql.RESUBMITTED_INTAKE_REPORTS,
    reports.report_previous: reports_sql.PREVIOUS_REPORT,
    reports.report_library: reports_sql.LIBRARY_REPORT,
    reports.report_library_renamed: reports_sql.RENAMED_LIBRARY_REPORT,
    reports.report_cohort: reports_sql.COHORT_REPORT,
    reports.report_net: reports_sql.NET_REPORT,
    reports.report_summary: reports_sql.NET_REPORT_SUMMARY,
    reports.report_detail: reports_sql.DETAIL_REPORT,
    reports.application_fee_ledger: reports_sql.FEE_LEDGER,
    reports.stage_counts: reports_sql.STAGE_COUNTS,
    reports.completeness: reports_sql.AGENT_COMPLETENESS,
    reports.report_by_intake: reports_sql.REQUEST_REPORTS,
    reports.report_intake_upsert: reports_sql.LATEST_INTAKE_REPORTS,
    reports.report_backlog_resume: reports_sql.BACKLOG_STATUS,
    reports.report_changes: reports_sql.INTAKE_CHANGES,
    steps.cast_columns: steps_sql.TYPED_FEE_CELLS,
    steps.cast_or_zero: steps_sql.ZERO_FILLED_FEE_CELLS,
    steps.parse_timestamp: steps_sql.APPLICATION_DATES,
    steps.fill_placeholder: steps_sql.FILLED_CELLS,
    steps.classify_applications: steps_sql.APPLICATION_LABELS,
    steps.filter_cohort: steps_sql.ENROLLED_COHORT,
    steps.source_order: steps_sql.REPORT_LINES,
    steps.dedupe_first: steps_sql.FIRST_AGENT_RECORDS,
    steps.join_lookup: steps_sql.APPLICATIONS_JOIN_FIRST_AGENT_RECORD,
    steps.resolve_agents: steps_sql.RESOLVED_AGENTS,
    steps.drop_columns: steps_sql.APPLICATIONS_WITH_AGENTS,
    steps.front_columns: steps_sql.AGENT_LED_APPLICATIONS,
    steps.join_detail: steps_sql.APPLICATIONS_JOIN_ALL_AGENT_RECORDS,
    steps.fee_metrics_clamped: steps_sql.CLAMPED_FEES,
    steps.fee_metrics_unclamped: steps_sql.UNCLAMPED_FEES,
    steps.join_metrics: steps_sql.APPLICATION_AMOUNTS,
    steps.filter_deductions: steps_sql.DEDUCTION_ENTRIES,
    steps.net_fees: steps_sql.NET_FEES,
    effects.is_blank: effects_sql.BLANK_VARIANTS,
    effects.clean_text: effects_sql.STRIPPED_CELLS,
    effects.recode_values: effects_sql.LEVELS,
    effects.membership_flag: effects_sql.COURSE_FLAGS,
    effects.conditional_label: effects_sql.PATHWAYS,
    effects.academic_year: effects_sql.YEARS_FROM_AUGUST,
    effects.academic_year_short: effects_sql.YEARS_FROM_JULY,
    effects.first_non_empty: effects_sql.RESOLVED_AGENT_CODES,
    effects.value_provenance: effects_sql.AGENT_CODE_SOURCES,
    effects.fill_measures: effects_sql.FILLED_AMOUNTS,
    effects.tuition_fee: effects_sql.TUITION_ENTRIES,
    effects.scholarship: effects_sql.REDUCTION_ENTRIES,
    effects.presessional_fee: effects_sql.DEPOSIT_ENTRIES,
    bundles.decode_payloads: bundles_sql.DECODED_FILES,
    bundles.validate_bundles: bundles_sql.BUNDLE_VALIDATION_RESULTS,
    bundles.validate_uploads: bundles_sql.UPLOAD_VIOLATIONS,
    bundles.concat_files: bundles_sql.CONCATENATIONS,
    bundles.merge_csv_text: bundles_sql.MERGED_CSV_LINES,
    bundles.csv_header_drift: bundles_sql.HEADER_DRIFT,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.quarantine_cells: quality_sql.BAD_CELL_COUNTS,
    quality.student_reconciliation: quality_sql.STUDENT_RECONCILIATION,
    quality.repeated_fee_rows: quality_sql.DUPLICATE_FEE_ENTRIES,
    quality.repeated_applications: quality_sql.DUPLICATE_APPLICATIONS,
    quality.recoverable_ids: quality_sql.RECOVERABLE_IDS,
    quality.dedupe_losses: quality_sql.DISCARDED_AGENT_CODES,
    quality.agent_source_conflicts: quality_sql.AGENT_CONFLICTS,
    quality.fee_rule_comparison: quality_sql.FEE_RULE_DIFFERENCES,
    quality.clear_reversals: quality_sql.OVERSTATED_COMMISSION,
    quality.upload_date_formats: dates_sql.UPLOAD_DATE_FORMATS,
    analytics.agent_commission_statement: analytics_sql.COMMISSION_STATEMENT,
    analytics.commission_month_end: analytics_sql.MONTH_END_CLOSES,
    analytics.commission_after_reversals: analytics_sql.INCOME_AFTER_REVERSALS,
    analytics.agent_year_on_year: analytics_sql.YEAR_ON_YEAR,
    analytics.top_agents_by_domicile: analytics_sql.TOP_AGENTS_BY_COUNTRY,
    analytics.post_app_handovers: analytics_sql.AGENT_HANDOVERS,
    analytics.contested_students: analytics_sql.CONTESTED_STUDENTS,
    analytics.agent_payment_cover: analytics_sql.PAYMENT_COVERAGE,
    analytics.agency_alias_groups: analytics_sql.ALIAS_GROUPS,
    analytics.commission_by_agency_group: analytics_sql.INCOME_BY_GROUP,
    analytics.enrolment_rollup: analytics_sql.ENROLMENT_ROLLUP,
    analytics.decision_turnaround: analytics_sql.DECISION_TURNAROUND,
    streams.stream_fee_metrics: streams_sql.FEE_METRICS,
    streams.stream_first_agent: streams_sql.AGENT_LOOKUP,
    streams.stream_weekly_applications: streams_sql.WEEKLY_APPLICATIONS,
    streams.stream_load_quality: streams_sql.LOAD_QUALITY,
    streams.stream_report_upsert: streams_sql.REPORT_METRICS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_BY_QUERY[query])
