"""Builders for each layout of the enrolment report.

Every layout except the detail report has one row per application. Agent records and fees are first
aggregated to one narrow row per student, so the wide applications table is joined only once. A
student's amounts repeat on each application; `plans.commission` counts them once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import money_or_zero, whole_number, whole_number_or_zero
from rollbook.functions.text import PLACEHOLDER, string_array_literal
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.columns import (
    add_missing_columns,
    cast_columns,
    fill_null_amounts,
    fill_placeholder,
    rename_columns,
)
from rollbook.operators.joins import salted_join, join_sliced
from rollbook.operators.ordering import add_row_number
from rollbook.plans.agents import (
    AGENT_COLUMNS,
    POST_APP_AGENT_COLUMNS,
    resolve_agent,
    get_first_agent_records,
    is_joinable,
    join_agent_records,
)
from rollbook.plans.applications import (
    LABEL_COLUMNS,
    classify,
    filter_enrolled_cohort,
    parse_application_dates,
)
from rollbook.plans.fees import (
    AMOUNT_COLUMNS,
    CLAMPED_FEE_RULE,
    NET_AMOUNT_COLUMNS,
    UNCLAMPED_FEE_RULE,
    FeeRule,
    filter_enrolled_entries,
    aggregate_max_fees,
    compute_net_fees,
    filter_priced_entries,
)
from rollbook.rules import DEFAULT_RULES, ENROLLED, Rules
from rollbook.schemas import CELL_TYPES, KINDS, Extracts, missing_column_defaults
from rollbook.sources.xlsx import MAX_SHEET_ROWS

JoinFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

NET_FIRST_MONTH = 7

# Report columns that no extract supplies; they always hold the placeholder.
UNSUPPLIED_COLUMNS = (
    "forename",
    "middle_names",
    "surname",
    "pathway_1",
    "pathway_2",
    "school_name",
    "enquiry_detail",
)
# Maps application column names to report column names.
OUTPUT_COLUMN_NAMES = {
    "student_id": "applicant_no",
    "domicile_desc": "country_of_domicile",
    "residence_description": "residency_description",
    "program_code": "programme_name",
    "program_description": "programme_description",
    "oncampus": "mode",
}

_DECISION_COLUMNS = ("decision", "decision_description")
_STATUS_COLUMNS = (
    *_DECISION_COLUMNS,
    "decision_date",
    "ests_code",
    "ests_desc",
    "last_institution_code",
)
_DERIVED_COLUMNS = (*LABEL_COLUMNS, *POST_APP_AGENT_COLUMNS, *AMOUNT_COLUMNS)

CURRENT_COLUMNS = (
    *AGENT_COLUMNS,
    "applicant_no",
    "application_date",
    "entry_term",
    "faculty",
    "programme_name",
    "mode",
    *_STATUS_COLUMNS,
    *_DERIVED_COLUMNS,
    *UNSUPPLIED_COLUMNS,
    "country_of_domicile",
    "residency_description",
    "level",
)
# The columns of the current report used to calculate commission.
KEY_METRIC_COLUMNS = (
    "applicant_no",
    "agent_code",
    "agent_name",
    "application_year",
    "level",
    *AMOUNT_COLUMNS,
)
PREVIOUS_COLUMNS = (
    *AGENT_COLUMNS,
    "applicant_no",
    "application_date",
    "entry_term",
    "residency_description",
    "faculty",
    "programme_name",
    "programme_description",
    "mode",
    *_STATUS_COLUMNS,
    *_DERIVED_COLUMNS,
    *UNSUPPLIED_COLUMNS,
    "country_of_domicile",
    "level",
)
LIBRARY_COLUMNS = (
    *AGENT_COLUMNS,
    "student_id",
    "application_date",
    "entry_term",
    "domicile_desc",
    "residence_description",
    "levl_code",
    "faculty",
    "program_code",
    "program_description",
    "oncampus",
    *_STATUS_COLUMNS,
    *_DERIVED_COLUMNS,
    *UNSUPPLIED_COLUMNS,
    "country_of_domicile",
    "level",
)
COHORT_COLUMNS = (
    *AGENT_COLUMNS,
    "student_id",
    "registration_code",
    "application_date",
    "entry_term",
    "domicile_desc",
    "residence_description",
    "level",
    "faculty",
    "program_code",
    "program_description",
    "oncampus",
    *_DECISION_COLUMNS,
    *_DERIVED_COLUMNS,
)


def conform_extracts(extracts: Extracts) -> Extracts:
    """Add missing columns to each extract, using the placeholder for text and null otherwise."""
    return Extracts(
        *(
            add_missing_columns(extract, missing_column_defaults(kind))
            for kind, extract in zip(KINDS, extracts)
        )
    )


def build_student_facts(
    agents: DataFrame,
    fees: DataFrame,
    fee_rule: FeeRule = CLAMPED_FEE_RULE,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per student with the first agent record and the maximum fees.

    Both sides are already partitioned by student, so the join adds no shuffle. The agent record
    and the fees without a valid id do not match and remain two separate rows.
    """
    max_fees = aggregate_max_fees(fees, fee_rule, scope, rules)
    return get_first_agent_records(agents, scope).join(
        max_fees, [*scope, "student_id"], "full"
    )


def enrich_applications(
    applications: DataFrame,
    student_facts: DataFrame,
    fee_rule: FeeRule = CLAMPED_FEE_RULE,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    join: JoinFn = join_sliced,
) -> DataFrame:
    """Add the agent and the four amount columns from `student_facts` to classified applications."""
    joined = join(
        applications, student_facts.filter(is_joinable(rules)), [*scope, "student_id"]
    )
    return fill_null_amounts(
        resolve_agent(joined, rules).withColumns(fee_rule.amounts()), AMOUNT_COLUMNS
    )


def format_agent_columns(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trim the agent columns and fill blanks with the placeholder, as in the current report."""
    return fill_placeholder(_nullify_agent_source(df, rules), AGENT_COLUMNS)


def with_reported_agents(
    applications: DataFrame,
    agents: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the current report's agent columns to applications, for callers that need no fees."""
    joined = join_agent_records(applications, agents, scope, rules)
    return format_agent_columns(resolve_agent(joined, rules), rules)


def current_report(
    extracts: Extracts, scope: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the main report: clamped commission, and placeholders for missing agents and residency."""
    applications, agents, fees = conform_extracts(extracts)
    student_facts = build_student_facts(
        agents, filter_priced_entries(fees), CLAMPED_FEE_RULE, scope, rules
    )
    return build_current_layout(applications, student_facts, scope, rules)


def build_current_layout(
    applications: DataFrame,
    student_facts: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    join: JoinFn = join_sliced,
) -> DataFrame:
    """Build the main report from conformed applications and the output of `build_student_facts`."""
    df = enrich_applications(
        classify(applications, rules),
        student_facts,
        CLAMPED_FEE_RULE,
        scope,
        rules,
        join,
    )
    programme_name = F.coalesce(
        F.col("program_code").cast("string"), "program_description"
    )
    df = df.withColumns(
        {"programme_name": programme_name, "residency_description": F.col("resd_desc")}
    )
    df = fill_placeholder(format_agent_columns(df, rules), ["residency_description"])
    return _lay_out(rename_columns(df, OUTPUT_COLUMN_NAMES), [*scope, *CURRENT_COLUMNS])


def previous_report(
    extracts: Extracts, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the previous layout: separate programme code and title, and no text trimmed or filled."""
    df = _nullify_agent_source(
        _classify_and_enrich(
            conform_extracts(extracts), CLAMPED_FEE_RULE, scope, rules
        ),
        rules,
    )
    return _lay_out(
        rename_columns(df, OUTPUT_COLUMN_NAMES), [*scope, *PREVIOUS_COLUMNS]
    )


def library_report(
    extracts: Extracts, rules: Rules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the report with unclamped commission, treating invalid applicant ids as student 0.

    This layout has its own rules for missing columns. Without an enrolment status, every fee is
    included; without a programme code, the course flags are unknown; without an agency column,
    there is no fallback to the agent record. Applications combined from several sheets list their
    own sheet's missing columns in `absent`.
    """
    fees = add_missing_columns(extracts.fees, {"enrolment_status": ENROLLED})
    applications, agents, fees = conform_extracts(extracts._replace(fees=fees))
    if "absent" not in applications.columns:
        added_columns = applications.drop(*extracts.applications.columns).columns
        applications = applications.withColumn(
            "absent", string_array_literal(added_columns).cast("array<string>")
        )
    zero_filled = Extracts(
        _cast_ids_or_zero(applications), _cast_ids_or_zero(agents), fees
    )
    # (report column, required source column, default when the source column is missing)
    fallbacks = (
        ("pres_sessional_course", "program_code", PLACEHOLDER),
        ("summer_school", "program_code", PLACEHOLDER),
        ("agent_code", "agency_code", None),
        ("agent_name", "agency_name", ""),
    )
    df = _classify_and_enrich(
        zero_filled, UNCLAMPED_FEE_RULE, scope, rules
    ).withColumns(
        {
            name: F.when(F.array_contains("absent", source_col), default).otherwise(
                F.col(name)
            )
            for name, source_col, default in fallbacks
        }
    )
    df = _nullify_agent_source(df, rules).withColumn(
        "country_of_domicile", F.col("domicile_desc")
    )
    return _lay_out(df, [*scope, *LIBRARY_COLUMNS])


def cohort_report(
    extracts: Extracts,
    year: str,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one academic year's enrolled applications, with each agent code's source system.

    Commission is unclamped. Invalid ids in all three extracts become 0, so they join to each other.
    """
    applications, agents, fees = map(_cast_ids_or_zero, extracts)
    applications = filter_enrolled_cohort(
        parse_application_dates(applications, rules), year, rules.first_month
    )
    cohort = _prefilter_to_applicants(Extracts(applications, agents, fees), scope)
    return _lay_out(
        _classify_and_enrich(cohort, UNCLAMPED_FEE_RULE, scope, rules),
        [*scope, *COHORT_COLUMNS],
    )


def net_report(
    extracts: Extracts, year: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a July-to-June year's raw enrolled applications, with agent record and net fees.

    Ids are not cast here, so they join on exact string equality.
    """
    cohort = filter_enrolled_cohort(
        parse_application_dates(extracts.applications, rules), year, NET_FIRST_MONTH
    )
    cohort = cohort.withColumn("application_year", F.lit(year[-5:]))
    _, agents, fees = _prefilter_to_applicants(extracts._replace(applications=cohort))
    student_facts = get_first_agent_records(agents, types={}).join(
        compute_net_fees(fees), "student_id", "full"
    )
    joined = join_sliced(
        cohort, student_facts.filter(is_joinable(rules)), ["student_id"]
    )
    return fill_null_amounts(joined, NET_AMOUNT_COLUMNS).drop("agent_row_id")


def summarize_net_report(report: DataFrame) -> DataFrame:
    """Summarize a net report in one row: row count, date range, and rows with an agent or fees."""
    return report.agg(
        F.count("*").alias("total_rows"),
        F.min("application_date").cast("date").alias("first_application"),
        F.max("application_date").cast("date").alias("last_application"),
        F.count("assisting_code").alias("rows_with_agent"),
        F.count_if(F.col("tuition_fees") > 0).alias("rows_with_fees"),
    )


def build_detail_report(
    extracts: Extracts, scope: Sequence[str] = (), extra_fee_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each application to its agent record and to each of its student's enrolled fee entries.

    Agent columns have the suffix `_x` when they come from the application and `_y` when they come
    from the agent record. Invalid ids and amounts become 0.
    """
    applications, agents, fees = map(_cast_ids_or_zero, conform_extracts(extracts))
    join_keys = [*scope, "student_id"]
    fee_columns = [
        "transaction_type",
        "sponsor_code",
        "enrolment_status",
        "amount",
        *extra_fee_columns,
    ]
    df = join_agent_records(applications, agents, scope).select(
        *scope,
        "row_id",
        F.col("agency_code").alias("agent_code_x"),
        F.col("agency_name").alias("agent_name_x"),
        whole_number(F.col("program_code")).alias("program_code"),
        "program_description",
        "student_id",
        "faculty",
        "levl_code",
        "application_date",
        F.col("assisting_code").alias("agent_code_y"),
        F.col("assisting_name").alias("agent_name_y"),
    )
    entries = cast_columns(
        filter_enrolled_entries(fees).select(*join_keys, *fee_columns),
        {"amount": money_or_zero},
    )
    return salted_join(df, entries, join_keys).select(*df.columns, *fee_columns)


def build_ordered_detail_report(extracts: Extracts, scope: Sequence[str]) -> DataFrame:
    """Build the detail report for single sheets, numbering `row_id` by application, then fee."""
    fees = extracts.fees.withColumnRenamed("row_id", "fee_row_id")
    df = build_detail_report(extracts._replace(fees=fees), scope, ["fee_row_id"])
    sort_key = F.col("row_id") * MAX_SHEET_ROWS + F.coalesce("fee_row_id", F.lit(0))
    df = storage.stage(df.withColumn("order", sort_key).drop("row_id", "fee_row_id"))
    return add_row_number(df, scope, "order", "row_id").drop("order")


def build_fee_ledger(applications: DataFrame, fees: DataFrame) -> DataFrame:
    """Join each application to its student's enrolled fee entries across all requests.

    Null ids and the id 0 do not identify a student, so they never match.
    """
    df = cast_columns(
        applications.select("row_id", "student_id", "entry_term"), CELL_TYPES
    )
    fee_columns = [
        "fee_request_id",
        "transaction_type",
        "fee_type",
        "sponsor_code",
        "amount",
    ]
    entries = filter_enrolled_entries(fees).withColumnRenamed(
        "request_id", "fee_request_id"
    )
    entries = cast_columns(entries.select("student_id", *fee_columns), CELL_TYPES)
    ledger = salted_join(df, entries.filter(F.col("student_id") != 0), ["student_id"])
    return ledger.select(*df.columns, *fee_columns)


def _classify_and_enrich(
    extracts: Extracts, fee_rule: FeeRule, scope: Sequence[str], rules: Rules
) -> DataFrame:
    student_facts = build_student_facts(
        extracts.agents, filter_priced_entries(extracts.fees), fee_rule, scope, rules
    )
    return enrich_applications(
        classify(extracts.applications, rules), student_facts, fee_rule, scope, rules
    )


def _prefilter_to_applicants(extracts: Extracts, scope: Sequence[str] = ()) -> Extracts:
    """Use a Bloom filter to drop nearly all agents and fees of non-applicants before the shuffle."""
    applications, agents, fees = extracts
    # Few students enrol twice in a year, so the row count sizes the filter as accurately as an
    # approximate distinct count would.
    bloom_filter = BloomFilter.of(
        applications.select(*scope, "student_id"), applications.count()
    )
    return Extracts(
        applications, bloom_filter.screen(agents), bloom_filter.screen(fees)
    )


def _cast_ids_or_zero(extract: DataFrame) -> DataFrame:
    return cast_columns(extract, {"student_id": whole_number_or_zero})


def _nullify_agent_source(df: DataFrame, rules: Rules) -> DataFrame:
    if rules.always_name_source:
        return df
    return df.withColumn("agent_source", F.lit(None).cast("string"))


def _lay_out(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    defaults = dict.fromkeys(UNSUPPLIED_COLUMNS, PLACEHOLDER)
    return add_missing_columns(df, defaults).select("row_id", *columns)
