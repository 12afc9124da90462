"""Aggregate the fee ledger to one row per student.

Every metric is a maximum, count or sum, so each task partially aggregates before the shuffle
and a house account with a large share of the ledger causes no skew.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    money,
    money_or_zero,
    sum_money,
    null_to_zero,
    whole_number,
)
from rollbook.operators.columns import cast_columns, fill_null_amounts
from rollbook.operators.joins import null_safe_join
from rollbook.plans.applications import with_typed_id
from rollbook.rules import (
    DEDUCTION_ENTRY,
    DEFAULT_RULES,
    DEPOSIT_ENTRY,
    ENROLLED,
    REDUCTION_ENTRY,
    TUITION_ENTRY,
    Rules,
)

AMOUNT_COLUMNS = (
    "tuition_fee",
    "scholarship",
    "commissionable_amount",
    "pres_sessional_fee",
)
NET_AMOUNT_COLUMNS = ("tuition_fees", "fees_deductions", "net_amount")
MAX_FEE_COLUMNS = ("peak_tuition", "peak_reduction", "peak_deposit")


@dataclass(frozen=True)
class FeeRule:
    """Defines how to parse amounts and derive `AMOUNT_COLUMNS` from `MAX_FEE_COLUMNS`."""

    read_amount: Callable[[Column], Column]
    derive: Callable[[Column, Column], tuple[Column, Column, Column]]

    def amounts(self) -> dict[str, Column]:
        """Return the expressions that compute `AMOUNT_COLUMNS` from `MAX_FEE_COLUMNS`."""
        tuition, reduction, deposit = map(F.col, MAX_FEE_COLUMNS)
        return dict(zip(AMOUNT_COLUMNS, (*self.derive(tuition, reduction), deposit)))


def clamped_commission(tuition: Column, reduction: Column) -> Column:
    """Return tuition minus the absolute reduction, floored at 0. Never null."""
    return F.greatest(unclamped_commission(tuition, reduction), F.lit(0)).try_cast(
        MONEY
    )


def unclamped_commission(tuition: Column, reduction: Column) -> Column:
    """Return tuition minus the absolute reduction, or null if tuition is null."""
    return tuition - null_to_zero(F.abs(reduction))


def _clamped_amounts(
    tuition: Column, reduction: Column
) -> tuple[Column, Column, Column]:
    commission = clamped_commission(tuition, reduction)
    return (
        F.nullifzero(tuition),
        F.nullifzero(F.abs(reduction)),
        F.nullifzero(commission),
    )


def _unclamped_amounts(
    tuition: Column, reduction: Column
) -> tuple[Column, Column, Column]:
    return (
        tuition,
        null_to_zero(F.abs(reduction)),
        unclamped_commission(tuition, reduction),
    )


# Invalid amounts are ignored, commission is never negative, and zeros become null.
CLAMPED_FEE_RULE = FeeRule(money, _clamped_amounts)
# Legacy rule: invalid amounts count as 0, and commission may be negative.
UNCLAMPED_FEE_RULE = FeeRule(money_or_zero, _unclamped_amounts)


def matches_entry(expected_values: Mapping[str, str]) -> Column:
    """Return whether a ledger row has exactly the expected value in each given column."""
    return reduce(
        operator.and_, (F.col(name) == value for name, value in expected_values.items())
    )


def filter_enrolled_entries(fees: DataFrame) -> DataFrame:
    """Return the ledger rows of enrolled students."""
    return fees.filter(F.col("enrolment_status") == ENROLLED)


def filter_priced_entries(fees: DataFrame) -> DataFrame:
    """Keep the fee types used for `AMOUNT_COLUMNS`, with a filter that is pushed down to the scan.

    Use it only where a student without these entries can be treated as having no fees.
    """
    entries = (TUITION_ENTRY, REDUCTION_ENTRY, DEPOSIT_ENTRY)
    return fees.filter(
        F.col("fee_type").isin(*(entry["fee_type"] for entry in entries))
    )


def filter_deduction_entries(fees: DataFrame) -> DataFrame:
    """Return the enrolled students' charges that are booked to the deductions account."""
    return fees.filter(matches_entry(DEDUCTION_ENTRY))


def aggregate_max_fees(
    fees: DataFrame,
    fee_rule: FeeRule = CLAMPED_FEE_RULE,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the maximum tuition, reduction and deposit, plus `fee_rows`, per enrolled student.

    Reductions are usually negative, so the maximum is the smallest discount. Entries without a
    valid id are grouped under a null `student_id`. `amount` and `program_code` must be raw: they
    are parsed only on matching entries. `extra` holds additional aggregates over the same rows.
    """
    amount = fee_rule.read_amount(F.col("amount"))
    is_pre_sessional = whole_number(F.col("program_code")).isin(
        *rules.pre_sessional_programmes
    )
    conditions = (
        matches_entry(TUITION_ENTRY),
        matches_entry(REDUCTION_ENTRY),
        matches_entry(DEPOSIT_ENTRY) & is_pre_sessional,
    )
    max_aggs = (
        F.max(F.when(condition, amount)).alias(name)
        for name, condition in zip(MAX_FEE_COLUMNS, conditions)
    )
    return (
        with_typed_id(filter_enrolled_entries(fees))
        .groupBy(*scope, "student_id")
        .agg(*max_aggs, F.count("*").alias("fee_rows"), *extra)
    )


def compute_fee_metrics(
    fees: DataFrame,
    fee_rule: FeeRule = CLAMPED_FEE_RULE,
    rules: Rules = DEFAULT_RULES,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute `AMOUNT_COLUMNS`, `fee_rows` and any `extra` per enrolled student with a valid id."""
    max_fees = aggregate_max_fees(fees, fee_rule, rules=rules, extra=extra)
    other_columns = [
        name
        for name in max_fees.columns
        if name not in ("student_id", *MAX_FEE_COLUMNS)
    ]
    students = max_fees.filter(F.col("student_id").isNotNull())
    return students.withColumns(fee_rule.amounts()).select(
        "student_id", *AMOUNT_COLUMNS, *other_columns
    )


def with_fee_amounts(
    applications: DataFrame, fees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the current report's `AMOUNT_COLUMNS` to applications, without joining agents."""
    amounts = compute_fee_metrics(filter_priced_entries(fees), rules=rules).select(
        "student_id", *AMOUNT_COLUMNS
    )
    return fill_null_amounts(
        null_safe_join(with_typed_id(applications), amounts, ["student_id"]),
        AMOUNT_COLUMNS,
    )


def compute_net_fees(fees: DataFrame) -> DataFrame:
    """Compute `NET_AMOUNT_COLUMNS` per raw student id on the deductions account.

    They are the maximum charge, the sum of the negative charges, and the total of those two. When
    every charge is negative, the maximum is therefore counted twice.
    """
    amount = F.col("amount")
    return (
        cast_columns(filter_deduction_entries(fees), {"amount": money})
        .filter(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.max(amount).alias("tuition_fees"),
            sum_money(F.when(amount < 0, amount)).alias("fees_deductions"),
        )
        .withColumn(
            "net_amount",
            (F.col("tuition_fees") + F.col("fees_deductions")).cast(MONEY_TOTAL),
        )
    )


def compare_fee_rules(fees: DataFrame) -> DataFrame:
    """Find students whose commission differs between fee rules, in one pass over the ledger.

    The rules are clamped, unclamped, and clamped with the largest discount instead of the smallest.
    """
    amount = money(F.col("amount"))
    amount_or_zero = money_or_zero(F.col("amount"))
    is_tuition = matches_entry(TUITION_ENTRY)
    is_reduction = matches_entry(REDUCTION_ENTRY)
    max_fees = aggregate_max_fees(
        fees,
        extra=[
            F.max(F.when(is_tuition, amount_or_zero)).alias("filled_tuition"),
            F.max(F.when(is_reduction, amount_or_zero)).alias("filled_reduction"),
            F.max(F.when(is_reduction, F.abs(amount))).alias("deepest_reduction"),
        ],
    )
    tuition = F.col("peak_tuition")
    commissions = {
        "clamped_amount": clamped_commission(tuition, F.col("peak_reduction")),
        "unclamped_amount": null_to_zero(
            unclamped_commission(F.col("filled_tuition"), F.col("filled_reduction"))
        ),
        "largest_reduction_amount": clamped_commission(
            tuition, F.col("deepest_reduction")
        ),
    }
    spread = (F.greatest(*commissions) - F.least(*commissions)).cast(MONEY_TOTAL)
    return (
        max_fees.withColumns(commissions)
        .select("student_id", *commissions, spread.alias("spread"))
        .filter(F.col("student_id").isNotNull() & (F.col("spread") > 0))
    )
