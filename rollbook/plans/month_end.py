"""Month-end commissionable income per agency, based on the rows received by each month's end.

Balances are computed incrementally. Each extract is aggregated per student and month, and running
minima and maxima carry those values forward. A window partition therefore never has more rows
than there are months, regardless of skew by student or agency.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import MONEY_TOTAL, sum_money, null_to_zero
from rollbook.functions.text import first_non_empty, blank_to_placeholder
from rollbook.plans.applications import is_registered, with_typed_id
from rollbook.plans.fees import (
    clamped_commission,
    aggregate_max_fees,
    filter_priced_entries,
)
from rollbook.schemas import Extracts

_STUDENT_MONTH_KEYS = ("student_id", "month_start")
# The aggregate function for each student fact, applied both within and across months.
_FACT_AGGREGATIONS = {
    "application": F.min,
    "record": F.min,
    "peak_tuition": F.max,
    "peak_reduction": F.max,
}


def compute_month_end_balances(extracts: Extracts) -> DataFrame:
    """Return accruals, clawbacks and the running balance for each month and agency with changes."""
    amount = F.col("amount")
    agency = F.col("agent_code")
    student_window = Window.partitionBy("student_id").orderBy("month_start")
    prev_amount, prev_agency = (
        F.lag(column).over(student_window) for column in (amount, agency)
    )

    def build_booking(agent_code: Column, change: Column) -> Column:
        return F.struct(agent_code.alias("agent_code"), change.alias("change"))

    bookings = F.when(
        agency == prev_agency, F.array(build_booking(agency, amount - prev_amount))
    )
    transfer_bookings = F.array(
        build_booking(agency, amount), build_booking(prev_agency, -prev_amount)
    )
    bookings = bookings.otherwise(transfer_bookings)
    change = F.col("change")
    agency_window = Window.partitionBy("agent_code").orderBy("month_start")
    balance = F.sum(F.col("accrued") - F.col("clawed_back")).over(agency_window)
    return (
        _compute_monthly_credits(extracts)
        .withColumn("bookings", bookings)
        .select("month_start", F.inline("bookings"))
        .filter(change != 0)
        .groupBy("month_start", "agent_code")
        .agg(
            F.count("*").alias("students_changed"),
            sum_money(F.when(change > 0, change)).alias("accrued"),
            sum_money(F.when(change < 0, -change)).alias("clawed_back"),
        )
        .withColumn("balance", balance.cast(MONEY_TOTAL))
    )


def _compute_monthly_credits(extracts: Extracts) -> DataFrame:
    """Return each student's month-end `agent_code` and `amount` for months with new records."""
    month_start = F.trunc(F.col("received_at").cast("date"), "month")
    applications, agents, fees = (
        df.withColumn("month_start", month_start) for df in extracts
    )

    def select_agent_struct(df: DataFrame, code_col: str, alias: str) -> DataFrame:
        return with_typed_id(df).select(
            *_STUDENT_MONTH_KEYS, F.struct("row_id", code_col).alias(alias)
        )

    monthly_updates = (
        select_agent_struct(
            applications.filter(is_registered()), "agency_code", "application"
        ),
        select_agent_struct(agents, "assisting_code", "record"),
        aggregate_max_fees(filter_priced_entries(fees), scope=["month_start"]),
    )
    running_window = Window.partitionBy("student_id").orderBy("month_start")
    agent_code = first_non_empty("application.agency_code", "record.assisting_code")
    amount = clamped_commission(F.col("peak_tuition"), F.col("peak_reduction"))
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), monthly_updates)
        .dropna(subset=list(_STUDENT_MONTH_KEYS))
        .groupBy(*_STUDENT_MONTH_KEYS)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _FACT_AGGREGATIONS.items()))
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in _FACT_AGGREGATIONS.items()
            }
        )
        .filter(F.isnotnull("application"))
        .withColumns(
            {
                "agent_code": blank_to_placeholder(agent_code),
                "amount": null_to_zero(amount),
            }
        )
    )
