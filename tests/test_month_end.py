"""Month-end close tests: clawback, handover, closed-period immutability and reconciliation."""

from datetime import date, datetime

from pyspark.sql import functions as F

from rollbook.plans import commission
from rollbook.plans.month_end import compute_month_end_balances
from rollbook.schemas import Extracts
from rollbook.sources.tables import read_extract_tables
from tests.support import REDUCTION, assert_same_rows, make_extracts, make_fee_row


def test_discount_triggers_clawback_and_lower_row_id_reassigns_agent(spark):
    def received_on(month, day=15):
        return {"received_at": datetime(2024, month, day)}

    enrolled = {"registration_code": "EN", **received_on(1)}
    inputs = make_extracts(
        spark,
        [
            {"student_id": "1", "agency_code": "A", **enrolled},
            {"student_id": "2", **enrolled},
        ],
        [
            {"row_id": 9, "student_id": "2", "assisting_code": "A", **received_on(1)},
            {
                "row_id": 3,
                "student_id": "2",
                "assisting_code": "B",
                **received_on(4, 1),
            },
        ],
        [
            make_fee_row("1", "1000", **received_on(1, 31)),
            make_fee_row("2", "700", **received_on(2)),
            make_fee_row("1", "-300", REDUCTION, **received_on(2)),
            # A smaller charge does not change the balance, so March has no output row.
            make_fee_row("1", "900", **received_on(3)),
        ],
    )
    assert_same_rows(
        compute_month_end_balances(inputs),
        [
            (date(2024, 1, 1), "A", 1, 1000, 0, 1000),
            (date(2024, 2, 1), "A", 2, 700, 300, 1400),
            (date(2024, 4, 1), "A", 1, 0, 700, 700),
            (date(2024, 4, 1), "B", 1, 700, 0, 700),
        ],
    )


def test_closed_months_are_immutable_and_final_balances_match_statement(
    spark, typical_dir
):
    inputs = read_extract_tables(spark, typical_dir)
    balances = compute_month_end_balances(inputs)
    pre_2024_inputs = Extracts(
        *(df.filter(F.year("received_at") < 2024) for df in inputs)
    )
    assert_same_rows(
        compute_month_end_balances(pre_2024_inputs),
        balances.filter(F.year("month_start") < 2024),
    )

    statement = commission.build_commission_statement(
        commission.attribute_students_to_agents(inputs)
    )
    totals = statement.groupBy("agent_code").agg(
        F.sum("commissionable_total").alias("total")
    )
    final_balances = balances.groupBy("agent_code").agg(
        F.max_by("balance", "month_start").alias("total")
    )
    assert_same_rows(final_balances.filter("total > 0"), totals.filter("total > 0"))
