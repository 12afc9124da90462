"""Model tests using holdout data and synthetic cases."""

import math
import random
from collections import defaultdict
from statistics import mean, median

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.learning import anomalies, header_mapping, propensity, segments, tuition
from rollbook.queries import cells_sql, learning, reports_sql, steps_sql
from rollbook.schemas import DIALECTS, KINDS, header_candidates
from rollbook.sources.tables import read_extract_tables, read_table, read_workbook_table
from rollbook.sources.workbooks import read_sheets
from tests.support import (
    REDUCTION,
    assert_same_rows,
    make_extracts,
    make_fee_row,
    normalize_header,
    run_sql,
)


def split_at_cutoff(data_dir, sql):
    return [
        run_sql(
            data_dir, f"FROM ({sql}) WHERE application_date {op} '2024-08-01'"
        ).to_pylist()
        for op in ("<", ">=")
    ]


def fit_baseline(train_rows, keys, target_fn, agg_fn):
    """Return a predictor of the aggregated target per key, falling back to the global aggregate."""
    groups = defaultdict(list)
    for row in train_rows:
        groups[tuple(row[key] for key in keys)].append(target_fn(row))
    fallback = agg_fn(map(target_fn, train_rows))
    group_stats = {
        group: agg_fn(values) for group, values in groups.items() if None not in group
    }
    return lambda row: group_stats.get(tuple(row[key] for key in keys), fallback)


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def is_enrolled(row):
    return row["registration_code"] == "EN"


def test_propensity_model_outperforms_domicile_baseline(spark, typical_dir, tmp_path):
    applications = read_table(spark, typical_dir, "applications")
    scores = propensity.publish_propensities(
        applications, learning.CUTOFF, str(tmp_path)
    )
    train_rows, test_rows = split_at_cutoff(
        typical_dir, steps_sql.classify_applications()
    )
    assert_same_rows(
        scores.drop("probability"), [(r["row_id"], is_enrolled(r)) for r in test_rows]
    )

    probabilities = dict(scores.select("row_id", "probability").collect())
    domicile_baseline = fit_baseline(train_rows, ["domicile_desc"], is_enrolled, mean)
    labels = list(map(is_enrolled, test_rows))
    auc_by_model = {
        "probability": roc_auc(
            labels, [probabilities[row["row_id"]] for row in test_rows]
        ),
        "baseline": roc_auc(labels, list(map(domicile_baseline, test_rows))),
    }
    assert auc_by_model["probability"] > auc_by_model["baseline"]
    metrics_df = spark.read.parquet(f"{tmp_path}/propensity/quality").drop("rows")
    assert dict(metrics_df.collect()) == pytest.approx(auc_by_model, abs=1e-3)


def test_tuition_model_outperforms_level_baseline(spark, typical_dir, tmp_path):
    applications, _, fees = read_extract_tables(spark, typical_dir)
    result = tuition.publish_tuition_estimates(
        applications, fees, learning.CUTOFF, str(tmp_path)
    )
    train_rows, test_rows = split_at_cutoff(
        typical_dir,
        f"""SELECT *, if(tuition_fee > 0, tuition_fee, NULL) AS known
        FROM ({steps_sql.classify_applications()}) LEFT JOIN ({steps_sql.CLAMPED_FEES}) USING (student_id)
        WHERE student_id IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY student_id)""",
    )
    known_tuition = [(row["student_id"], row["known"]) for row in test_rows]
    assert_same_rows(result.drop("estimated_tuition"), known_tuition)

    train_rows, test_rows = (
        [row for row in rows if row["known"]] for rows in (train_rows, test_rows)
    )
    estimates = dict(result.select("student_id", "estimated_tuition").collect())
    predictors = {
        "estimated_tuition": lambda row: estimates[row["student_id"]],
        "baseline": fit_baseline(
            train_rows,
            ["levl_code", "residence_description"],
            lambda r: float(r["known"]),
            median,
        ),
    }
    median_errors = {
        name: median(abs(predict(row) - float(row["known"])) for row in test_rows)
        for name, predict in predictors.items()
    }
    assert median_errors["estimated_tuition"] < 0.75 * median_errors["baseline"]
    metrics_df = spark.read.parquet(f"{tmp_path}/tuition/errors").drop("students")
    assert dict(metrics_df.collect()) == pytest.approx(median_errors, rel=0.05)


@pytest.mark.parametrize("cutoff", ["2023-08-01", "1678-01-01"])
def test_edge_case_rows_are_scored_even_without_training_data(spark, odd_dir, cutoff):
    probabilities, estimates = (
        [row[-1] for row in query(spark, odd_dir, cutoff).collect()]
        for query in (learning.enrolment_propensity, learning.tuition_estimate)
    )
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
    assert estimates and all(0 <= estimate < math.inf for estimate in estimates)


def test_agencies_are_assigned_to_nearest_centroid(spark, data_dir):
    agencies = learning.agent_segments(spark, data_dir)
    features_sql = f"""
        SELECT agent_code, count(*), avg((registration_code IS NOT DISTINCT FROM 'EN')::INT),
            avg((level IN ('PGT', 'PGR') IS TRUE)::INT), avg((pathway = 'CEG')::INT),
            avg((pres_sessional_course = 'Y')::INT)
        FROM ({reports_sql.CURRENT_REPORT}) JOIN applications USING (row_id)
        WHERE agent_code <> '--' GROUP BY agent_code"""
    assert_same_rows(agencies.drop("segment"), run_sql(data_dir, features_sql))

    clusters = defaultdict(list)
    for row in agencies.collect():
        clusters[row.segment].append(
            [row[feature] for feature in segments.SHARE_FEATURES]
        )
    centroids = {
        segment: list(map(mean, zip(*points))) for segment, points in clusters.items()
    }
    assert sorted(centroids) == [0, 1, 2, 3, 4]
    for segment, points in clusters.items():
        for point in points:
            min_distance = min(
                math.dist(point, centroid) for centroid in centroids.values()
            )
            assert math.dist(point, centroids[segment]) == pytest.approx(min_distance)


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(spark):
    points = [(0.0, 1.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0)]
    assigned = segments.assign_segments(
        spark.createDataFrame(points, segments.SHARE_FEATURES), 5
    )
    assert_same_rows(assigned, [(*point, int(point[0])) for point in points])


def test_injected_ledger_anomalies_rank_highest(spark, tmp_path):
    rng = random.Random(4)
    students = [str(number) for number in range(1, 301)]
    ledger = [
        make_fee_row(student, str(rng.randrange(18_000, 24_000)))
        for student in students
    ]
    ledger += [
        make_fee_row(student, str(-rng.randrange(500, 3_000)), REDUCTION)
        for student in students[::3]
    ]
    ledger += [
        make_fee_row("2", "2000000"),
        make_fee_row("3", "-60000", REDUCTION),
        make_fee_row("5", "15000", REDUCTION),
    ]
    ledger += [
        make_fee_row("6", "-90000"),
        *[make_fee_row("8", "20000")] * 400,
        make_fee_row("301", "-9000"),
    ]
    peer_group = {"levl_code": "UG", "residence_description": "Overseas"}
    inputs = make_extracts(
        spark, [{"student_id": s, **peer_group} for s in students[:-1]], fees=ledger
    )
    scores = anomalies.publish_anomaly_scores(
        inputs.applications, inputs.fees, str(tmp_path)
    )
    ranked = scores.orderBy("review_rank").collect()
    assert {row.student_id: row.main_reason for row in ranked if row.needs_review} == {
        2: "tuition",
        3: "reduction_share",
        5: "positive_reduction_share",
        6: "reversal_share",
        8: "ledger_length",
        301: "uncovered_reversal",
    }
    assert len(ranked) == len(students) + 1
    for row in ranked:
        assert row.review_rank == 1 + sum(
            r.anomaly_score > row.anomaly_score for r in ranked
        )


def test_positive_or_excess_reductions_are_flagged_for_review(spark, typical_dir):
    entries_sql = f"""
    SELECT {steps_sql.TYPED_ID} AS id, {cells_sql.money("amount")} AS value,
        sponsor_code = 'DET' AND sponsor_desc = 'Tuition Fee Reduction' AS is_reduction,
        sponsor_code = 'SELF' AND sponsor_desc = 'Self' AS is_tuition
    FROM fees WHERE enrolment_status = 'EN' AND fee_type = 'Tuition Fees'"""
    anomalous_ids_sql = f"""
    SELECT id FROM ({entries_sql}) WHERE id IS NOT NULL GROUP BY id
    HAVING max(value) FILTER (is_reduction) > 0
        OR max(abs(value)) FILTER (is_reduction) > greatest(max(value) FILTER (is_tuition), 0)"""
    expected_ids = set(run_sql(typical_dir, anomalous_ids_sql)["id"].to_pylist())
    scores = learning.fee_anomaly_scores(spark, typical_dir).collect()
    flagged_ids = {row.student_id for row in scores if row.needs_review}
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) < 0.2 * len(scores)
    )


def test_masked_headers_are_inferred_from_column_values(spark, data_root):
    workbooks = read_workbook_table(spark, str(data_root / "sf0.1"))
    sheets = storage.stage(
        read_sheets(workbooks.select("workbook_id", "kind", "file_bytes"))
    )
    is_holdout = (F.col("workbook_id") % 5 == 0) & (F.col("data_rows") >= 5)
    placeholders = F.transform(
        "headers", lambda _, index: F.format_string("Unnamed: %d", index)
    )
    masked_df = sheets.withColumn(
        "headers", F.when(is_holdout, placeholders).otherwise(F.col("headers"))
    )

    columns = header_mapping.extract_sheet_columns(masked_df)
    tokens = storage.stage(header_mapping.compute_token_shares(masked_df))
    suggestions = header_mapping.suggest_header_mappings(
        columns, tokens, header_mapping.fit_column_profiles(columns, tokens)
    )
    labels_df = header_mapping.extract_sheet_columns(sheets.where(is_holdout))
    predictions = labels_df.join(
        suggestions.drop("header"), ["workbook_id", "column_no"]
    ).collect()
    is_correct = [row.suggested_column == row.cell for row in predictions if row.cell]
    extra_col_suggestions = [
        row.suggested_column for row in predictions if row.header == "Checked by"
    ]
    assert len(is_correct) > 1_000 and mean(is_correct) > 0.8
    assert extra_col_suggestions.count(None) > 0.8 * len(extra_col_suggestions) > 10


def test_misspelt_headers_are_mapped(spark, data_dir):
    suggestions = learning.suggest_header_mapping(spark, data_dir).collect()
    column_by_header = {
        (kind, normalize_header(header)): column
        for kind in KINDS
        for column, headers in header_candidates(kind, DIALECTS).items()
        for header in headers
    }
    misspelt = [
        row
        for row in suggestions
        if (row.kind, normalize_header(row.header)) in column_by_header
    ]
    assert len(misspelt) > 10
    assert [row.suggested_column for row in misspelt] == [
        column_by_header[row.kind, normalize_header(row.header)] for row in misspelt
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.agent_segments,
        learning.fee_anomaly_scores,
        learning.suggest_header_mapping,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert not query(spark, empty_dir).collect()
