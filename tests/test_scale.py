"""Tests that query plans scale to large inputs and skewed keys."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import salted_join, key_range_filter
from rollbook.operators.ordering import add_row_number
from rollbook.operators.partitioning import group_by_high_cardinality
from rollbook.plans.audits import repeated_entries
from rollbook.plans.intakes import request_reports
from rollbook.plans.reports import current_report, build_detail_report
from rollbook.plans.uploads import read_latest_sheets
from rollbook.queries import analytics, quality, reports, steps
from rollbook.schemas import CELLS
from rollbook.sources.tables import read_extract_tables, read_table
from rollbook.streaming.report import ReportStream
from tests.support import assert_same_rows, table
from tests.usage import total_shuffle_bytes, task_metrics

NUM_ROWS = 120_000


@pytest.fixture
def cluster(spark):
    """Return a session that plans small test tables like large tables on a cluster."""
    session = spark.newSession()
    for setting, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def skewed_column(hot_value, default):
    return F.when(F.col("id") % 3 == 0, hot_value).otherwise(default)


def largest_task_share(df):
    """Return the largest fraction of rows written by a single task."""
    rows_per_file = storage.stage(df).groupBy("_metadata.file_name").count()
    row_counts = [count for _, count in rows_per_file.collect()]
    return max(row_counts) / sum(row_counts)


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.M))


@pytest.mark.parametrize("hot_id", [None, "29999999"])
def test_hot_student_and_request_keys_are_distributed_across_tasks(
    cluster, typical_dir, hot_id
):
    applications = cluster.range(0, NUM_ROWS, numPartitions=16).select(
        F.col("id").alias("row_id"),
        skewed_column(1, F.col("id")).alias("request_id"),
        skewed_column(hot_id, F.col("id").cast("string")).alias("student_id"),
        F.sha2(F.col("id").cast("string"), 512).alias("faculty"),
    )
    extracts = read_extract_tables(cluster, typical_dir)._replace(
        applications=applications
    )
    requests = read_table(cluster, typical_dir, "report_requests")
    assert largest_task_share(request_reports(extracts, requests)) < 0.12
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    assert largest_task_share(current_report(extracts)) < 0.12


def test_salted_join_distributes_exact_duplicates_across_tasks(cluster):
    details = cluster.range(0, NUM_ROWS, numPartitions=16).select(
        skewed_column(1, F.col("id")).alias("key")
    )
    joined = salted_join(
        cluster.range(NUM_ROWS).toDF("key"), details, ["key"], rows_per_slice=1_000
    )
    assert largest_task_share(joined) < 0.12


@pytest.mark.parametrize(
    ("n_rows", "n_details"), [(10_000, 4_000), (6_000, 6_000), (300, 200_000)]
)
def test_salted_join_splits_key_skewed_on_both_sides(spark, n_rows, n_details):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")

    def make_skewed_df(n_hot_rows, id_column):
        key = F.when(F.col("id") < n_hot_rows, -1).otherwise(F.col("id") - n_hot_rows)
        return session.range(n_hot_rows + 30_000).select(
            key.alias("key"), F.col("id").alias(id_column)
        )

    joined = salted_join(
        make_skewed_df(n_rows, "row"), make_skewed_df(n_details, "detail"), ["key"]
    )
    row_counts = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == n_rows * n_details + 30_000 and max(
        row_counts
    ) < 0.12 * sum(row_counts)


def test_detail_report_distributes_invalid_ids_across_tasks(cluster, typical_dir):
    def make_invalid_id_df(n_rows, **columns):
        df = cluster.range(n_rows).selectExpr(
            "id AS row_id", "concat('x', id) AS student_id"
        )
        return df.withColumns(columns)

    fees = make_invalid_id_df(
        4_000, enrolment_status=F.lit("EN"), amount=F.col("row_id").cast("string")
    )
    extracts = read_extract_tables(cluster, typical_dir)
    report = build_detail_report(
        extracts._replace(applications=make_invalid_id_df(10_000), fees=fees)
    )
    row_counts = [
        count for _, count in report.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 40_000_000 and max(row_counts) < 0.12 * sum(row_counts)


def test_salted_join_splits_hot_keys_when_too_many_to_broadcast(cluster, monkeypatch):
    monkeypatch.setattr("rollbook.operators.joins.FEW_ROWS", 0)
    details = cluster.range(NUM_ROWS).select(
        skewed_column(1, F.col("id")).alias("key"), "id"
    )
    joined = salted_join(
        cluster.range(NUM_ROWS).toDF("key"), details, ["key"], rows_per_slice=1_000
    )
    assert largest_task_share(joined) < 0.12


@pytest.mark.parametrize("few_rows", [0, 1_000])
def test_uploaded_files_are_never_shuffled(
    cluster, typical_dir, plan_of, monkeypatch, few_rows
):
    monkeypatch.setattr("rollbook.operators.joins.FEW_ROWS", few_rows)
    workbooks = read_table(cluster, typical_dir, "workbooks")
    sheets = read_latest_sheets(workbooks, with_rows=False)
    assert not re.search(r"\) Exchange\nInput.*file_bytes", plan_of(sheets))
    assert sheets.count() == workbooks.select("request_id", "kind").distinct().count()


def test_key_lookup_scans_small_fraction_of_history(cluster, tmp_path):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set("spark.sql.shuffle.partitions", "8")
    history = ReportStream(cluster, str(tmp_path)).applications
    for _ in range(2):
        history.upsert(
            cluster.range(2_000_000).selectExpr("id * 7919 % 2000000 AS student_id")
        )
    lookup_keys = cluster.createDataFrame(
        [(3,), (1_999_990,), (None,)], "student_id bigint"
    )
    matches = history.read(among=lookup_keys)
    assert len(matches.collect()) == 4
    scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 4 <= scan.metrics().apply("numOutputRows").value() < 0.05 * 4_000_000


def test_high_cardinality_aggregation_with_hot_key_keeps_tasks_small(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollbook.operators.partitioning.GROUPS_PER_TASK", 3_000)
    df = cluster.range(0, NUM_ROWS, numPartitions=16).select(
        skewed_column(-1, F.col("id")).alias("key")
    )
    with task_metrics(cluster, tmp_path) as tasks:
        duplicates = (
            group_by_high_cardinality(df, ["key"], NUM_ROWS)
            .count()
            .filter("count > 1")
            .collect()
        )
    assert duplicates == [(-1, NUM_ROWS // 3)]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert (
        len(records_read) >= 16 + NUM_ROWS // 3_000 + 32
        and max(records_read) < 0.12 * NUM_ROWS
    )


def test_only_duplicate_candidates_are_grouped_by_column_values(cluster, tmp_path):
    columns = dict.fromkeys(["request_id", *CELLS["fees"]], F.lit("9"))
    columns["sponsor_desc"] = F.sha2((F.col("id") % 20_000).cast("string"), 512)
    fees = cluster.range(0, 20_100, numPartitions=2).withColumns(columns)
    with task_metrics(cluster, tmp_path) as tasks:
        assert_same_rows(
            repeated_entries(fees).select("copies", "surplus_amount"), [(2, 9)] * 100
        )
    assert 0 < total_shuffle_bytes(tasks) < 40 * 20_100


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Spark's hash functions skip nulls, so all three rows have the same hash.
    fees = table(spark, "fees", [{"amount": "5"}, {"amount": "5"}, {"fee_type": "5"}])
    assert_same_rows(repeated_entries(fees).select("amount", "copies"), [("5", 2)])


def test_row_numbering_distributes_large_group_across_tasks(cluster):
    numbered = add_row_number(cluster.range(4 * NUM_ROWS), [], "id", "place")
    assert largest_task_share(numbered) < 0.12


def test_current_report_prunes_scans_and_minimises_shuffles(
    cluster, typical_dir, plan_of
):
    # Disable AQE so that reused exchanges show up in the plan before execution.
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    plan = plan_of(current_report(read_extract_tables(cluster, typical_dir)))
    assert (
        count_operators("Scan parquet", plan),
        count_operators("Exchange", plan),
    ) == (3, 4)
    assert "EqualTo(enrolment_status,EN)" in plan and "In(fee_type" in plan
    assert "study_level" not in plan and "received_at" not in plan


def test_key_range_filter_is_pushed_down(cluster, typical_dir, plan_of):
    in_range = key_range_filter(cluster.range(40, 43).toDF("workbook_id"))
    plan = plan_of(read_table(cluster, typical_dir, "workbooks").filter(in_range))
    assert "GreaterThanOrEqual(workbook_id,40), LessThanOrEqual(workbook_id,42)" in plan


def test_per_student_joins_reuse_aggregation_partitioning(
    cluster, typical_dir, plan_of
):
    plan = plan_of(analytics.post_app_handovers(cluster, typical_dir))
    assert count_operators("Exchange", plan) == 4
    assert "decision_description" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.report_summary,
        reports.report_detail,
        reports.report_changes,
        steps.source_order,
        quality.column_profile,
        quality.dedupe_losses,
        analytics.top_agents_by_domicile,
        analytics.contested_students,
        analytics.similar_agency_names,
        analytics.enrolment_rollup,
    ],
)
def test_plans_avoid_python_udfs_and_use_equi_joins(
    cluster, typical_dir, plan_of, query
):
    with mock.patch.object(storage, "store", wraps=storage.store) as store_spy:
        result = query(cluster, typical_dir)
    for df in (result, *(call.args[0] for call in store_spy.call_args_list)):
        assert not re.search(
            "Python|Arrow|CartesianProduct|NestedLoopJoin", plan_of(df)
        )
