"""Tests for netting out ledger reversals: a worked example, invariants and skewed input."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rollbook import cli, storage
from rollbook.jobs.ledger import publish_cleared_ledger
from rollbook.operators.columns import cast_columns
from rollbook.plans.fees import compute_fee_metrics
from rollbook.plans.reversals import ACCOUNT_KEYS, net_out_reversals
from rollbook.schemas import CELL_TYPES
from rollbook.sources.extracts import read_extract
from rollbook.sources.tables import read_table
from tests.support import (
    REDUCTION,
    TUITION,
    assert_same_rows,
    make_fee_row,
    table,
    write_tables,
)
from tests.usage import total_shuffle_bytes, task_metrics

REVERSED_FEES = [
    make_fee_row("1", "9000", received_at=datetime(2023, 1, 1)),
    make_fee_row("01.0", "-9e3", transaction_type="A"),
    make_fee_row("2", "20000.004", program_code="7"),
    make_fee_row("2", "-20000", program_code="007"),
    make_fee_row("3", "-500", REDUCTION),
    make_fee_row("3", "500", REDUCTION),
]
UNREVERSED_FEES = [
    make_fee_row("1", "9000"),
    make_fee_row("2", "15000"),
    make_fee_row("3", "1000"),
    # A different request, programme, sponsor spelling or status gives a different account key.
    make_fee_row("4", "100"),
    make_fee_row("4", "-100", request_id=2),
    make_fee_row("4", "-100", program_code="7"),
    make_fee_row("4", "-100", sponsor_desc="self"),
    make_fee_row("4", "-100", enrolment_status="WD"),
    *(
        make_fee_row(student_id, amount)
        for student_id in (None, "x")
        for amount in ("5", "-5")
    ),
    *(
        make_fee_row("5", amount)
        for amount in ("0", "-0", "0.001", "-0.001", None, "none")
    ),
]


def test_reversals_cancel_one_to_one_and_cleared_ledger_is_valid_report_input(
    spark, tmp_path
):
    write_tables(tmp_path, fees=UNREVERSED_FEES + REVERSED_FEES)
    assert (
        cli.main(["clear", f"--fees={tmp_path}/fees.parquet", f"--output={tmp_path}"])
        == 0
    )
    remaining = read_extract(spark, f"{tmp_path}/cleared_ledger/standing", "fees")
    assert_same_rows(remaining, table(spark, "fees", UNREVERSED_FEES))
    cancelled = spark.read.parquet(f"{tmp_path}/cleared_ledger/cancelled")
    assert_same_rows(cancelled, table(spark, "fees", REVERSED_FEES))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/cleared_ledger/overstated"),
        [
            (1, 1, 1, 9_000, 9_000, 9_000, 0),
            (1, 2, 1, 20_000, 20_000, 15_000, 5_000),
            # The reversed entry is a discount, so the report understates the amount.
            (1, 3, 1, 500, 500, 1_000, -500),
        ],
    )
    assert (
        compute_fee_metrics(remaining)
        .filter("student_id = 2")
        .first()
        .commissionable_amount
        == 15_000
    )


def test_netting_preserves_rows_and_balances_and_is_idempotent(
    spark, data_dir, tmp_path
):
    def compute_nonzero_balances(entries):
        accounts = cast_columns(entries, CELL_TYPES).groupBy(*ACCOUNT_KEYS)
        return accounts.agg(F.sum("amount").alias("sum")).filter("sum != 0")

    fees = read_table(spark, data_dir, "fees")
    publish_cleared_ledger(fees, str(tmp_path))
    remaining = spark.read.parquet(f"{tmp_path}/cleared_ledger/standing")
    cancelled = spark.read.parquet(f"{tmp_path}/cleared_ledger/cancelled")
    assert_same_rows(remaining.union(cancelled), fees)
    assert_same_rows(
        compute_nonzero_balances(remaining), compute_nonzero_balances(fees)
    )
    assert net_out_reversals(remaining).cancelled.isEmpty()


def test_netting_distributes_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("rollbook.operators.joins.BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    constant_columns = {"student_id": "29999999", "enrolment_status": "EN", **TUITION}
    fees = session.range(0, 90_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, "-9").otherwise("9").alias("amount"),
        *(F.lit(value).alias(name) for name, value in constant_columns.items()),
    )
    rows_per_file = []

    def stage_and_record_counts(df):
        staged = storage.stage(df)
        rows_per_file.extend(
            count
            for _, count in staged.groupBy("_metadata.file_name").count().collect()
        )
        return staged

    remaining, cancelled = net_out_reversals(fees, stage_and_record_counts)
    assert_same_rows(remaining.groupBy("amount").count(), [("9", 30_000)])
    assert_same_rows(
        cancelled.groupBy("amount").count(), [("9", 30_000), ("-9", 30_000)]
    )
    assert max(rows_per_file) < 0.4 * 90_000


def test_unreversed_rows_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollbook.operators.joins.BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fees = session.range(0, 20_100, numPartitions=4).selectExpr(
        "string(id % 20000) AS student_id",
        "if(id < 20000, '9', '-9') AS amount",
        "'EN' AS enrolment_status",
        "sha2(string(id), 512) AS study_level",
    )
    with task_metrics(session, tmp_path) as tasks:
        remaining, cancelled = map(storage.stage, net_out_reversals(fees))
    assert (remaining.count(), cancelled.count()) == (19_900, 200)
    assert 0 < total_shuffle_bytes(tasks) < 40 * 20_100


@pytest.mark.parametrize("setting", [("BITS_PER_KEY", 3), ("MAX_BYTES", 0)])
def test_undersized_bloom_filter_does_not_change_results(spark, monkeypatch, setting):
    monkeypatch.setattr(f"rollbook.operators.bloom.{setting[0]}", setting[1])
    pairs = [
        make_fee_row(str(student_id), amount)
        for student_id in range(10, 500)
        for amount in ("7", "-7")
    ]
    unmatched = [make_fee_row(str(student_id), "-8") for student_id in range(10, 500)]
    remaining, cancelled = net_out_reversals(
        table(spark, "fees", UNREVERSED_FEES + REVERSED_FEES + pairs + unmatched)
    )
    assert_same_rows(remaining, table(spark, "fees", UNREVERSED_FEES + unmatched))
    assert_same_rows(cancelled, table(spark, "fees", REVERSED_FEES + pairs))
