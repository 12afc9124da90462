"""Commission per agency.

The report repeats a student's amounts on every application, so summing its rows overcounts.
These plans start from `attribute_students_to_agents`, which returns one row per student.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    money,
    sum_money,
    null_to_zero,
    safe_divide,
)
from rollbook.functions.text import PLACEHOLDER, blank_to_null, blank_to_placeholder
from rollbook.operators.columns import fill_null_amounts
from rollbook.plans.agents import resolve_agent, get_first_agent_records
from rollbook.plans.applications import (
    classify,
    get_first_applications,
    is_registered,
    parse_application_dates,
    with_typed_id,
)
from rollbook.plans.fees import (
    AMOUNT_COLUMNS,
    filter_enrolled_entries,
    compute_fee_metrics,
    matches_entry,
    filter_priced_entries,
)
from rollbook.plans.reports import format_agent_columns, with_reported_agents
from rollbook.rules import DEFAULT_RULES, PAYMENT_ENTRY, Rules
from rollbook.schemas import CELLS, Extracts

TOTAL_COLUMNS = (
    "tuition_total",
    "scholarship_total",
    "commissionable_total",
    "pres_sessional_total",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# A quantile sketch of this size has a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096


def has_agent() -> Column:
    """Return whether a report row has an agent code other than the placeholder."""
    return F.col("agent_code") != PLACEHOLDER


def attribute_students_to_agents(
    extracts: Extracts, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first enrolled application per valid student id, with its agent and amounts.

    All three extracts are reduced to one row per student first, so the joins add no shuffle and
    cannot be skewed.
    """
    registered = parse_application_dates(extracts.applications, rules).filter(
        is_registered()
    )
    enrolled = classify(get_first_applications(registered), rules)
    joined = enrolled.join(
        get_first_agent_records(extracts.agents), "student_id", "left"
    ).join(
        compute_fee_metrics(filter_priced_entries(extracts.fees), rules=rules),
        "student_id",
        "left",
    )
    return fill_null_amounts(
        format_agent_columns(resolve_agent(joined, rules), rules), AMOUNT_COLUMNS
    )


def build_commission_statement(attributed: DataFrame) -> DataFrame:
    """Aggregate student counts and `TOTAL_COLUMNS` per agency and academic year.

    Each row gets the most frequent agency name in its group, preferring non-placeholder names.
    """
    year = F.coalesce("application_year", F.lit(PLACEHOLDER)).alias("application_year")
    totals_by_name = attributed.groupBy("agent_code", year, "agent_name").agg(
        F.count("*").alias("students"),
        *(
            sum_money(amount).alias(total)
            for amount, total in zip(AMOUNT_COLUMNS, TOTAL_COLUMNS)
        ),
    )
    name = F.col("agent_name")
    name_sort_key = F.struct(name == PLACEHOLDER, -F.col("students"), name)
    return totals_by_name.groupBy("agent_code", "application_year").agg(
        F.min_by(name, name_sort_key).alias("agent_name"),
        F.sum("students").alias("students"),
        *(sum_money(total).alias(total) for total in TOTAL_COLUMNS),
    )


def compute_year_on_year(attributed: DataFrame) -> DataFrame:
    """Compare each agency's yearly totals with the prior year, adding growth and a running total."""
    with_year = attributed.filter(has_agent() & F.col("application_year").isNotNull())
    year_window = Window.partitionBy("agent_code").orderBy(
        F.col("application_year").substr(1, 4).cast("int")
    )
    previous_year_window = year_window.rangeBetween(-1, -1)
    total = F.col("commissionable_total")
    previous_total = F.col("previous_total")
    return (
        _aggregate_income(with_year, "agent_code", "application_year")
        .withColumns(
            {
                "previous_students": null_to_zero(
                    F.max("students").over(previous_year_window)
                ),
                "previous_total": null_to_zero(F.max(total).over(previous_year_window)),
            }
        )
        .withColumns(
            {
                "growth": safe_divide(total - previous_total, previous_total),
                "running_total": F.sum(total).over(year_window).cast(MONEY_TOTAL),
            }
        )
    )


def rank_agents_by_country(attributed: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` agencies per country by commissionable income, with their shares."""
    country = blank_to_placeholder("domicile_desc").alias("country")
    income = _aggregate_income(attributed.filter(has_agent()), country, "agent_code")
    total = F.col("commissionable_total")
    country_totals = income.groupBy("country").agg(F.sum(total).alias("country_total"))
    # Each task keeps only its local top N rows per country before the window's shuffle.
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(total.desc(), "agent_code")
    )
    top_agents = income.withColumn("place", rank).filter(F.col("place") <= top_n)
    share = safe_divide(total, F.col("country_total"))
    return top_agents.join(country_totals, "country").select(
        "country", "place", "agent_code", "students", total, share.alias("share")
    )


def summarize_agency_transfers(attributed: DataFrame) -> DataFrame:
    """Aggregate students and income transferred from the applying agency to one appointed later."""
    transfers = attributed.withColumns(
        {
            "from_code": F.col("agent_code"),
            "to_code": blank_to_null("agent_code_post_app"),
        }
    )
    return _aggregate_income(
        transfers.filter(F.col("to_code") != F.col("from_code")), "from_code", "to_code"
    )


def aggregate_income_by_group(
    attributed: DataFrame, agent_groups: DataFrame
) -> DataFrame:
    """Aggregate income per agency group, given a mapping from `agent_code` to `group_code`."""
    return (
        _aggregate_income(attributed.filter(has_agent()), "agent_code")
        .join(agent_groups.select("agent_code", "group_code"), "agent_code")
        .groupBy("group_code")
        .agg(
            F.count("*").alias("codes_used"),
            F.sum("students").alias("students"),
            sum_money("commissionable_total").alias("commissionable_total"),
        )
    )


def find_multi_agency_students(
    extracts: Extracts, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find students with commission whose applications name multiple agencies.

    `excess_amount` is the commissionable amount times the number of agencies beyond the first.
    """
    reported = with_reported_agents(extracts.applications, extracts.agents, rules=rules)
    claims = (
        reported.filter(F.col("student_id").isNotNull() & has_agent())
        .groupBy("student_id")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("agent_code").alias("agencies"),
            F.min_by("agent_code", "row_id").alias("first_agent_code"),
        )
        .filter(F.col("agencies") > 1)
    )
    amount = F.col("commissionable_amount")
    excess = amount * (F.col("agencies") - 1).cast("decimal(19,0)")
    return (
        claims.join(_get_positive_commissions(extracts.fees, rules), "student_id")
        .withColumn("excess_amount", excess.cast(MONEY_TOTAL))
        .withColumnRenamed("student_id", "applicant_no")
    )


def compute_payment_coverage(attributed: DataFrame, fees: DataFrame) -> DataFrame:
    """Compute how much of each agency's commissionable income its students have paid.

    Identical entries within a request are deduplicated. A resubmitted intake repeats its ledger,
    so only the request with the highest payment total counts for each student. Refunds are
    subtracted, and each student's coverage is capped at their own commissionable amount.
    """
    entries = filter_enrolled_entries(fees).filter(matches_entry(PAYMENT_ENTRY))
    payments = with_typed_id(entries.select("request_id", *CELLS["fees"]).distinct())
    paid_by_student = (
        payments.groupBy("student_id", "request_id")
        .agg(sum_money(-money(F.col("amount"))).alias("paid"))
        .groupBy("student_id")
        .agg(F.max("paid").alias("paid"))
    )
    amount_due = F.col("commissionable_amount")
    amount_covered = F.least(amount_due, F.greatest("paid", F.lit(0)))
    return (
        attributed.filter(has_agent() & (amount_due > 0))
        .join(paid_by_student, "student_id", "left")
        .groupBy("agent_code")
        .agg(
            F.count("*").alias("students"),
            F.count_if(amount_covered == amount_due).alias("paid_in_full"),
            F.count_if(amount_covered == 0).alias("paid_nothing"),
            sum_money(amount_due).alias("commissionable_total"),
            sum_money(amount_covered).alias("covered_total"),
        )
    )


def estimate_commission_quantiles(
    applications: DataFrame,
    fees: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of the positive commissions per study level and fee residency.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    amount = F.col("commissionable_amount")
    students = classify(get_first_applications(applications), rules).join(
        _get_positive_commissions(fees, rules), "student_id"
    )
    sketch = F.kll_sketch_agg_bigint(
        (amount * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([pct / 100 for pct in percentiles])
    )
    group_quantiles = students.groupBy(
        blank_to_placeholder("level").alias("level"),
        blank_to_placeholder("resd_desc").alias("residency_description"),
    ).agg(F.count("*").alias("students"), quantile_cents.alias("all_cents"))
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "all_cents")
    ).alias("pct", "cents")
    return group_quantiles.select("*", exploded_quantiles).select(
        "level",
        "residency_description",
        "pct",
        "students",
        (F.col("cents").cast("decimal(18,0)") / 100).cast(MONEY).alias("amount"),
    )


def _get_positive_commissions(fees: DataFrame, rules: Rules) -> DataFrame:
    """Return the students with a positive commissionable amount."""
    amount = F.col("commissionable_amount")
    fee_metrics = compute_fee_metrics(filter_priced_entries(fees), rules=rules)
    return fee_metrics.filter(amount > 0).select("student_id", amount)


def _aggregate_income(attributed: DataFrame, *keys: Column | str) -> DataFrame:
    return attributed.groupBy(*keys).agg(
        F.count("*").alias("students"),
        sum_money("commissionable_amount").alias("commissionable_total"),
    )
