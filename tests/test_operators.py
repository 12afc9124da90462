"""Tests for the generic operators against brute-force reference results."""

import itertools
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators import columns, profiling
from rollbook.operators.components import find_connected_components
from rollbook.operators.joins import salted_join, join_sliced
from rollbook.operators.ordering import add_row_number
from rollbook.operators.similarity import SHORT_TEXT_LENGTH, find_similar_pairs
from tests.support import assert_same_rows


def test_rename_columns_keeps_existing_target_and_allows_swaps(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a", "b", "c.1", "d"])
    renamed = columns.rename_columns(
        df, {"a": "b", "c.1": "d", "d": "c.1", "absent": "x"}
    )
    assert renamed.first().asDict() == {"b": 2, "d": 3, "c.1": 4}
    with pytest.raises(ValueError, match="'x'"):
        columns.rename_columns(df, {"a": "x", "b": "x"})


def test_column_operators_skip_missing_columns(spark):
    df = spark.createDataFrame([(" -- ", None)], "a string, n int")
    df = columns.fill_placeholder(df, ["a", "absent"], "n/a")
    df = columns.fill_null_amounts(df, ["n", "absent"])
    df = columns.add_missing_columns(df, {"a": "new", "b": "--"})
    df = columns.move_columns_to_front(df, ["absent", "b"])
    assert list(df.first().asDict().items()) == [("b", "--"), ("a", "n/a"), ("n", 0)]


def test_salted_join_matches_plain_left_join(spark):
    rows = [(key, row) for row, key in enumerate([1] * 9 + [2, 3] + [4, None] * 7)]
    details = (
        [(1, value % 7) for value in range(60)] + [(2, 0)] * 40 + [(3, None), (None, 5)]
    )
    joined = salted_join(
        spark.createDataFrame(rows, "key int, row int"),
        spark.createDataFrame(details, "key int, value int"),
        ["key"],
        rows_per_slice=3,
    )
    expected = [
        (key, row, value)
        for key, row in rows
        for value in [
            value for detail_key, value in details if key and detail_key == key
        ]
        or [None]
    ]
    assert_same_rows(joined, expected)


def test_join_sliced_preserves_left_rows_and_matches_null_keys(spark):
    rows = [
        (key, row_id)
        for row_id, key in enumerate([None] * 30 + [1] * 30 + [2] * 30 + [3, 4])
    ]
    lookup = {None: "no id", 1: "heavy", 3: "light", 5: "unused"}
    joined = join_sliced(
        spark.createDataFrame(rows, "key int, row_id long"),
        spark.createDataFrame(list(lookup.items()), "key int, value string"),
        ["key"],
        rows_per_slice=4,
    )
    assert_same_rows(joined, [(key, row_id, lookup.get(key)) for key, row_id in rows])


@pytest.fixture(scope="module")
def ordered_groups():
    """Return dense, sparse and boundary sort keys across a null group and two non-null groups."""
    rng = random.Random(3)
    sparse_keys = {
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**50), 2**50) for _ in range(60)),
    }
    return {
        None: sorted(sparse_keys),
        "dense": list(range(65_500, 65_600)),
        "single": [0],
    }


def test_row_numbers_are_consecutive_across_blocks(spark, ordered_groups):
    expected = [
        (g, key, n)
        for g, keys in ordered_groups.items()
        for n, key in enumerate(keys, 1)
    ]
    df = spark.createDataFrame(
        [row[:2] for row in reversed(expected)], "g string, key long"
    )
    assert_same_rows(add_row_number(df, ["g"], "key", "place"), expected)


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain = random.Random(5).sample(range(1_000, 2_000), 300)
    pairs = [(member, link) for link in range(299) for member in chain[link : link + 2]]
    pairs += [(member, -1) for member in range(10, 500)] + [
        (1, None),
        (2, None),
        (3, -2),
    ]
    df = storage.stage(spark.createDataFrame(pairs, "member int, link int"))
    expected = [(member, min(chain)) for member in chain]
    expected += [(member, 10) for member in range(10, 500)] + [(1, 1), (2, 2), (3, 3)]
    assert_same_rows(find_connected_components(df, "member", "link"), expected)


def test_similar_pairs_match_brute_force_levenshtein_across_text_lengths(spark):
    rng, texts = random.Random(11), set()
    for length, alphabet in itertools.product(
        [
            1,
            3,
            12,
            SHORT_TEXT_LENGTH - 1,
            SHORT_TEXT_LENGTH + 1,
            SHORT_TEXT_LENGTH + 3,
            300,
        ],
        ["ab", "abcdefgh"],
    ):
        original = rng.choices(alphabet, k=length)
        for _ in range(14):
            variant = list(original)
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(variant))
    expected = duckdb.sql(
        """SELECT a, b, levenshtein(a, b) AS distance FROM unnest($1) x(a), unnest($1) y(b)
        WHERE a < b AND distance <= 2""",
        params=[sorted(texts)],
    ).fetchall()
    df = storage.stage(spark.createDataFrame([(text,) for text in texts], ["name"]))
    assert len(expected) > 300
    assert_same_rows(find_similar_pairs(df, "name"), expected)


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    id_col = F.col("id")
    value = F.when(id_col % 200 == 0, -1).when(id_col % 250 == 1, -2).otherwise(id_col)
    df = spark.range(0, 600_000, numPartitions=600).select(
        value.cast("string").alias("value")
    )
    [heavy_hitter] = profiling.find_heavy_hitters(df, F.col("value"), 0.005).collect()
    assert heavy_hitter == ("-1", 600_000, pytest.approx(3_000, abs=300))
    estimate = profiling.sketch_columns({"t": df}).first().distinct_estimate
    assert estimate == pytest.approx(594_602, rel=0.025)


def test_integer_width_inference_uses_exclusive_bounds(spark):
    limits = {"a": 126, "b": 127, "c": -128, "d": 32_767, "e": 2**31 - 1}
    df = spark.createDataFrame([tuple(limits.values())], list(limits))
    widths = profiling.profile_columns({"t": df}).select("column_name", "integer_bits")
    assert_same_rows(widths, zip(limits, [8, 16, 16, 32, 64]))
