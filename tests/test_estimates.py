"""Test sketch-based estimates and fuzzy name matching against exact results."""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache

import pytest

from rollbook.queries import analytics, quality, reports_sql
from rollbook.schemas import CELLS
from tests.support import assert_same_rows, run_sql, read_table_rows


def report_rows(data_dir):
    sql = f"FROM ({reports_sql.CURRENT_REPORT}) WHERE applicant_no IS NOT NULL ORDER BY row_id"
    return run_sql(data_dir, sql).to_pylist()


def filled_cells(data_dir, kind, column):
    cells = ((row[column] or "").strip() for row in read_table_rows(data_dir, kind))
    return [cell for cell in cells if cell not in ("", "--")]


def is_close(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    profile = quality.column_profile_approx(spark, data_dir).collect()
    tables = {kind: read_table_rows(data_dir, kind) for kind in CELLS}
    assert len(profile) == 34
    for stats in profile:
        cells = [row[stats.column_name] for row in tables[stats.table_name]]
        assert (stats.total_rows, stats.null_rows) == (len(cells), cells.count(None))
        assert is_close(stats.distinct_estimate, len(set(cells) - {None}), 0.03, 0)
        assert stats.low_cardinality == (stats.distinct_estimate < len(cells) / 2)


def test_detects_heavy_hitter_keys(spark, data_dir):
    heavy_hitters = quality.heavy_keys_approx(spark, data_dir).collect()
    for kind, column in quality.MONITORED_KEYS.items():
        counts = Counter(filled_cells(data_dir, kind, column))
        reported = {
            row.key_value: row for row in heavy_hitters if row.table_name == kind
        }
        assert {key for key, n in counts.items() if n >= 0.005 * counts.total()} <= set(
            reported
        )
        for key, row in reported.items():
            assert (
                row.counted_rows == counts.total()
                and counts[key] >= 0.004 * counts.total()
            )
            assert abs(row.rows_estimate - counts[key]) <= 0.001 * counts.total()


def test_approx_agent_reach_is_within_tolerance(spark, data_dir):
    applicants = defaultdict(list)
    for row in report_rows(data_dir):
        for year in (row["application_year"] or "--", "ALL"):
            applicants[row["agent_code"], year].append(row["applicant_no"])
    estimates = analytics.agent_reach_approx(spark, data_dir).collect()
    assert len(estimates) == len(applicants)
    for agent_code, year, application_count, estimate in estimates:
        assert application_count == len(applicants[agent_code, year])
        assert is_close(estimate, len(set(applicants[agent_code, year])), 0.05, 2)


def test_commission_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    amounts = defaultdict(list)
    for row in {
        row["applicant_no"]: row for row in reversed(report_rows(data_dir))
    }.values():
        if row["commissionable_amount"] > 0:
            group_key = (row["level"] or "").strip() or "--", row[
                "residency_description"
            ]
            amounts[group_key].append(row["commissionable_amount"])
    quantiles = analytics.commission_quantiles_approx(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(amounts)
    for level, residency, pct, student_count, amount in quantiles:
        ordered = sorted(amounts[level, residency])
        ranks = range(
            bisect_left(ordered, amount) + 1, bisect_right(ordered, amount) + 1
        )
        assert student_count == len(ordered)
        assert any(
            abs(rank - pct * student_count / 100) <= 0.005 * student_count + 1
            for rank in ranks
        )


def test_finds_all_name_pairs_within_edit_distance(spark, data_dir):
    @cache
    def within_distance(a, b, max_edits):
        if not a or not b or abs(len(a) - len(b)) > max_edits:
            return abs(len(a) - len(b)) <= max_edits
        if a[0] == b[0]:
            return within_distance(a[1:], b[1:], max_edits)
        return any(
            within_distance(*rest, max_edits - 1)
            for rest in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
        )

    columns = [
        ("applications", "agency_name"),
        ("agents", "assisting_name"),
        ("agents", "post_app_agent"),
    ]
    cells = (cell for column in columns for cell in filled_cells(data_dir, *column))
    name_counts = Counter(" ".join(cell.lower().split()) for cell in cells)
    expected = [
        (a, b, 1 if within_distance(a, b, 1) else 2, name_counts[a], name_counts[b])
        for a, b in itertools.combinations(sorted(name_counts), 2)
        if within_distance(a, b, 2)
    ]
    assert_same_rows(analytics.similar_agency_names(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        quality.heavy_keys_approx,
        analytics.agent_reach_approx,
        analytics.commission_quantiles_approx,
        analytics.similar_agency_names,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_dir, query):
    assert not query(spark, empty_dir).collect()


def test_empty_columns_have_no_distinct_values(spark, empty_dir):
    profile_df = quality.column_profile_approx(spark, empty_dir).drop(
        "table_name", "column_name"
    )
    assert_same_rows(profile_df, [(0, 0, 0, False)] * 34)
