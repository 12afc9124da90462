"""Tests that Bloom filters, bucketing and partition pruning reduce I/O without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook import cli
from rollbook.jobs import reports as jobs
from rollbook.jobs.intakes import RequestReportStore
from rollbook.operators.bloom import BloomFilter
from rollbook.operators.joins import join_bucketed, null_safe_join
from rollbook.plans import reports
from rollbook.schemas import INTAKE_KEYS
from rollbook.sinks.bucketed_table import publish_bucketed, read_bucketed
from rollbook.sources.tables import extract_sources, read_extract_tables, read_table
from tests.support import assert_same_rows, make_extracts, make_fee_row, write_tables
from tests.test_scale import skewed_column, largest_task_share
from tests.worked_example import CHECKED_COLUMNS, EXPECTED_CURRENT_REPORT, TABLES


@pytest.fixture
def fixed(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def flatten_plan(node):
    children = node.children()
    return [
        node,
        *(n for i in range(children.size()) for n in flatten_plan(children.apply(i))),
    ]


def get_executed_operators(df, prefix):
    """Execute the DataFrame and return the physical plan nodes whose names start with `prefix`."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in flatten_plan(plan) if node.nodeName().startswith(prefix)]


def total(nodes, metric):
    return sum(node.metrics().apply(metric).value() for node in nodes)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key", "'x' AS tag")
    keys = df.filter("key IS NULL OR key % 10 = 0").withColumn(
        "key", F.col("key").cast("int")
    )
    filtered_df = BloomFilter.of(keys).screen(df)
    assert filtered_df.columns == df.columns and keys.exceptAll(filtered_df).isEmpty()
    assert 20_000 <= filtered_df.count() < 20_000 + 0.003 * 180_000
    assert BloomFilter.of(keys.limit(0)).screen(df).isEmpty()

    monkeypatch.setattr("rollbook.operators.bloom.MAX_BYTES", 12_800)
    capped_bloom = BloomFilter.of(keys)
    assert (
        capped_bloom.blocks.count() == 200
        and keys.exceptAll(capped_bloom.screen(df)).isEmpty()
    )
    assert BloomFilter.of(df).screen(df) is df


@pytest.mark.parametrize(
    ("report", "year"),
    [(reports.cohort_report, "2023-24"), (reports.net_report, "23-24")],
)
def test_bloom_filter_reduces_cohort_shuffle(
    fixed, typical_dir, monkeypatch, report, year
):
    bloom_df = report(read_extract_tables(fixed, typical_dir), year)
    monkeypatch.setattr("rollbook.operators.bloom.MAX_BYTES", 0)
    baseline_df = report(read_extract_tables(fixed, typical_dir), year)
    shuffles = (
        get_executed_operators(df, "Exchange") for df in (bloom_df, baseline_df)
    )
    bloom_records, baseline_records = (
        total(nodes, "shuffleRecordsWritten") for nodes in shuffles
    )
    assert bloom_records < 0.4 * baseline_records
    assert_same_rows(bloom_df, baseline_df)


def test_bucketed_report_shuffles_only_applications(
    spark, fixed, typical_dir, tmp_path
):
    _, agents, fees = extract_sources(typical_dir)
    location = f"{tmp_path}/it's 100% stored"
    jobs.publish_students(spark, agents, fees, location, buckets=5)
    inputs = read_extract_tables(fixed, typical_dir)
    students = read_bucketed(fixed, location)
    report = reports.build_current_layout(
        inputs.applications, students, join=join_bucketed
    )
    (shuffle,) = get_executed_operators(report, "Exchange")
    assert (
        "applications.parquet" in shuffle.toString()
        and "peak_" not in shuffle.toString()
    )
    assert_same_rows(report, reports.current_report(inputs))


@pytest.mark.parametrize("hot", [None, 7])
def test_bucketed_join_avoids_hot_key_skew(fixed, tmp_path, hot):
    lookup = fixed.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    bucketed_lookup = publish_bucketed(lookup, f"{tmp_path}/lookup", "key", 16)
    skewed_df = (
        fixed.range(60_000)
        .select("id", skewed_column(hot, F.col("id")))
        .toDF("row_id", "key")
    )
    joined = join_bucketed(skewed_df, bucketed_lookup, ["key"])
    assert largest_task_share(joined) < 0.12
    assert_same_rows(joined, null_safe_join(skewed_df, lookup, ["key"]))


def test_cli_report_uses_latest_students_table(spark, tmp_path):
    def run_report(input_dir, num_buckets):
        applications, agents, fees = extract_sources(input_dir)
        students_args = [
            f"--agents={agents}",
            f"--fees={fees}",
            f"--buckets={num_buckets}",
        ]
        assert (
            cli.main(["students", *students_args, f"--output={tmp_path}/students"]) == 0
        )
        report_args = [
            f"--applications={applications}",
            f"--output={tmp_path}",
            "--table-only",
        ]
        assert cli.main(["report", *report_args]) == 1
        assert (
            cli.main(["report", *report_args, f"--students={tmp_path}/students"]) == 0
        )
        return spark.read.parquet(f"{tmp_path}/final_reports/table").select(
            *CHECKED_COLUMNS
        )

    assert_same_rows(
        run_report(write_tables(tmp_path / "old", **TABLES), 2), EXPECTED_CURRENT_REPORT
    )
    updated_df = run_report(
        write_tables(tmp_path / "new", **TABLES | {"fees": [make_fee_row("5", "70")]}),
        3,
    )
    assert_same_rows(
        updated_df.filter("tuition_fee > 0").select("row_id", "tuition_fee"), [(5, 70)]
    )


def test_read_intakes_prunes_partitions(spark, fixed, typical_dir, tmp_path):
    requests = read_table(spark, typical_dir, "report_requests")
    report_store = RequestReportStore(spark, str(tmp_path))
    report_store.publish(read_extract_tables(spark, typical_dir), requests)
    first_row = report_store.read().orderBy("row_id").first()
    report_store.publish(
        make_extracts(spark, [{"request_id": first_row.request_id}]), requests
    )
    intakes = [(first_row.uni_id, first_row.intake_id)] * 2 + [
        (None, None),
        ("nowhere", "never"),
    ]
    intake_filter = F.concat_ws("|", *INTAKE_KEYS).isin(
        f"{first_row.uni_id}|{first_row.intake_id}", "|"
    )
    expected = report_store.read().filter(intake_filter).collect()

    # Corrupt the files in all other partitions so that any unpruned read fails.
    keys_df = spark.createDataFrame(intakes, INTAKE_KEYS).fillna("")
    required_buckets = {
        row[0]
        for row in keys_df.select(F.pmod(F.xxhash64(*INTAKE_KEYS), F.lit(16))).collect()
    }
    for path in tmp_path.glob("commit_no=*/*/intake_bucket=*/*.parquet"):
        if int(re.search(r"intake_bucket=(\d+)", str(path))[1]) not in required_buckets:
            path.write_bytes(b"spoilt on purpose")
    for session in (spark, fixed):
        table = RequestReportStore(session, str(tmp_path))
        assert_same_rows(
            table.read_intakes(session.createDataFrame(intakes, INTAKE_KEYS)), expected
        )
    assert sum(row.request_id == first_row.request_id for row in expected) == 1
