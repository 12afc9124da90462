"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows.

`null_safe_join` leaves skew handling to adaptive query execution (AQE), at no extra cost. The joins
that move the most data count their keys first and split hot keys into salt buckets (*slices*).
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rollbook import storage

BROADCAST_BYTES = 16 << 20
FEW_ROWS = 200_000
ROWS_PER_SALT_BUCKET = 5_000
# Maximum output of one grid cell in a many-to-many join, as a multiple of the salt bucket size.
_FAN_OUT = 50
_MAX_KEY_RANGES = 32
# Only the top N hot keys bypass the bucketed join; no other key can hold over 1/N of the rows.
_BYPASSING_KEYS = 4_096


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the key columns of `rows`.

    Spark partitions a null-safe join by expressions derived from the keys, so it never shares its
    partitioning with an upstream or downstream aggregation. That leaves AQE free to split skewed
    partitions.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined_df = rows.join(
        lookup.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def broadcast_if_small(lookup: DataFrame, threshold_factor: int = 1) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most `threshold_factor * BROADCAST_BYTES`.

    A larger lookup is returned unchanged. Estimating the size evaluates the lookup once, so it
    should already be materialized.
    """
    byte_lengths = (
        F.coalesce(F.octet_length(lookup[field.name].cast("string")), F.lit(0))
        for field in lookup.schema
        if not isinstance(field.dataType, NumericType)
    )
    size_bytes = (
        lookup.agg(F.sum(sum(byte_lengths, F.lit(16 * len(lookup.columns))))).first()[0]
        or 0
    )
    return (
        F.broadcast(lookup)
        if size_bytes <= threshold_factor * BROADCAST_BYTES
        else lookup
    )


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect narrow rows such as keys; return None if over `FEW_ROWS` or `BROADCAST_BYTES`."""
    table = rows.limit(FEW_ROWS + 1).toArrow()
    return table if len(table) <= FEW_ROWS and table.nbytes <= BROADCAST_BYTES else None


def broadcast_collected(table: pa.Table, source_df: DataFrame) -> DataFrame:
    """Convert the result of `collect_if_small(source_df)` to a DataFrame with a broadcast hint."""
    df = source_df.sparkSession.createDataFrame(table, source_df.schema.toNullable())
    return F.broadcast(df if len(table) else df.limit(0))


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow lookup: broadcast it if small, otherwise stage it to storage."""
    collected = collect_if_small(lookup)
    return (
        storage.stage(lookup)
        if collected is None
        else broadcast_collected(collected, lookup)
    )


def key_range_filter(keys_df: DataFrame) -> Column:
    """Build a min/max predicate that covers every key in `keys_df` and pushes down to Parquet.

    If keys increase over time, this lets a lookup of recent keys skip most of a large table.
    """
    ranges = (
        F.struct(F.min(key), F.max(key), F.some(F.isnull(key)))
        for key in keys_df.columns
    )
    predicates = (
        F.col(key).between(low, high) | (F.isnull(key) & F.lit(bool(has_null)))
        for key, (low, high, has_null) in zip(
            keys_df.columns, keys_df.agg(*ranges).first()
        )
    )
    return reduce(operator.and_, predicates)


def key_multi_range_filter(
    key: str, values: pa.ChunkedArray, max_ranges: int = _MAX_KEY_RANGES
) -> Column:
    """Like `key_range_filter`, but cover collected integer keys with up to `max_ranges` ranges.

    The ranges exclude the widest gaps, so Parquet skips those pages in a table sorted by the key.
    """
    sorted_keys = np.unique(values.drop_null().to_numpy())
    gap_indices = np.sort(
        np.argsort(np.diff(sorted_keys.astype(float)))[1 - max_ranges :]
    )
    segments = (
        segment for segment in np.split(sorted_keys, gap_indices + 1) if len(segment)
    )
    predicates = [
        f"(`{key}` >= {segment[0]} AND `{key}` <= {segment[-1]})"
        for segment in segments
    ]
    return F.expr(
        " OR ".join([*predicates, f"`{key}` IS NULL" if values.null_count else "false"])
    )


def join_sliced(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a left `null_safe_join`, salting the rows of hot keys by `row_id`.

    The lookup is assumed to grow with the data, so it is never broadcast. For wide rows, the
    shuffle also keeps the generated code on either side of it small enough for the JVM to compile.
    """
    n_salts = F.ceil(F.count("*") / rows_per_slice).alias("_slices")
    hot_keys = materialize_lookup(
        rows.groupBy(*keys).agg(n_salts).filter(F.col("_slices") > 1)
    )
    salt = F.xxhash64("row_id")
    salted_df = null_safe_join(rows, hot_keys, keys).withColumn(
        "_slice", _assign_salt(salt, "_slices")
    )
    replicated_df = null_safe_join(lookup, hot_keys, keys).withColumn(
        "_slice", _explode_salts("_slices")
    )
    salted_df = salted_df.drop("_slices")
    replicated_df = replicated_df.drop("_slices").hint("merge")
    return null_safe_join(salted_df, replicated_df, [*keys, "_slice"]).drop("_slice")


def join_bucketed(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Like `join_sliced`, for a `stored` lookup table bucketed by a single bigint key.

    The lookup is not shuffled. Rows with a hot or null key are distributed across all buckets by
    `row_id` and match nothing there; the lookup rows for those few keys are joined separately.
    """
    (key,) = keys
    hot_key_counts = rows.groupBy(key).count().filter(F.col("count") > rows_per_slice)
    hot_keys = (
        hot_key_counts.dropna()
        .orderBy(F.desc("count"))
        .limit(_BYPASSING_KEYS)
        .toArrow()[key]
    )
    is_bypassed = F.isnull(key) | F.col(key).isin(hot_keys.to_pylist())
    payload = F.struct(*stored.drop(key).columns)
    bypass_df = broadcast_if_small(
        stored.filter(is_bypassed).select(key, payload.alias("_bypassed"))
    )
    bucketed_df = stored.select(F.col(key).alias("_key"), payload.alias("_found")).hint(
        "merge"
    )
    routed_df = rows.withColumn(
        "_route", F.when(is_bypassed, F.xxhash64("row_id")).otherwise(F.col(key))
    )
    joined_df = routed_df.join(
        bucketed_df, (F.col("_route") == F.col("_key")) & ~is_bypassed, "left"
    )
    return (
        null_safe_join(joined_df, bypass_df, keys)
        .withColumn("_found", F.coalesce("_found", "_bypassed"))
        .select("*", "_found.*")
        .drop("_route", "_key", "_found", "_bypassed")
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a salted many-to-many 'left' or 'inner' join. Null keys never match.

    AQE detects skew from a join's input size rather than its output, and splits only one side of a
    left join. Here each hot key is split into a grid, with `rows` salted into `_down` buckets and
    `right_df` into `_across` buckets, so that each grid cell has bounded input and output.
    """
    right_df = right_df.dropna(subset=list(keys))
    salt_counts = materialize_lookup(
        _compute_salt_counts(rows, right_df, keys, rows_per_slice)
    )
    salted_keys = [*keys, "_line", "_column"]
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, salt_axis: tuple[str, str], replica_axis: tuple[str, str]
    ) -> DataFrame:
        # The partition id spreads exact duplicates. Unlike a random salt, it is stable on retry.
        salt = F.xxhash64(F.spark_partition_id(), *df.columns)
        return (
            null_safe_join(df.withColumn("_salt", salt), salt_counts, keys)
            .withColumn(salt_axis[0], _assign_salt(F.col("_salt"), salt_axis[1]))
            .withColumn(replica_axis[0], _explode_salts(replica_axis[1]))
            .drop("_salt", "_down")
            # An explicit partition count stops AQE from coalescing cells with small inputs.
            .repartition(n_partitions, *salted_keys)
        )

    left_axis = ("_line", "_down")
    right_axis = ("_column", "_across")
    salted_right_df = (
        salt_and_replicate(right_df, right_axis, left_axis)
        .drop("_across")
        .withColumn("_matched", F.lit(True))
    )
    # A key with `_across` > 1 is known to match in some cell, so drop its unmatched replicas.
    return (
        salt_and_replicate(rows, left_axis, right_axis)
        .join(salted_right_df.hint("merge"), salted_keys, how)
        .filter(F.col("_matched").isNotNull() | (F.coalesce("_across", F.lit(1)) == 1))
        .drop("_line", "_column", "_across", "_matched")
    )


def _compute_salt_counts(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the keys that need salting, with left (`_down`) and right (`_across`) salt counts."""
    union_df = rows.select(*keys, F.lit(True).alias("_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    n_left = F.count_if("_left")
    n_right = F.count_if(~F.col("_left"))
    max_cell_output = _FAN_OUT * rows_per_slice

    def count_salts(n_rows: Column, n_other: Column) -> Column:
        """Size one axis. Grid cells are square unless the other side is too small to split."""
        bucket_size = F.greatest(
            max_cell_output / F.greatest(n_other, F.lit(1)), F.lit(max_cell_output**0.5)
        )
        return F.greatest(
            F.ceil(n_rows / F.least(bucket_size, F.lit(rows_per_slice))), F.lit(1)
        )

    return (
        union_df.groupBy(*keys)
        .agg(
            count_salts(n_left, n_right).alias("_down"),
            count_salts(n_right, n_left).alias("_across"),
        )
        .filter((F.col("_down") > 1) | (F.col("_across") > 1))
    )


def _assign_salt(salt: Column, count_col: str) -> Column:
    """Map `salt` to one of the key's `count_col` salt buckets, or to 0 if the count is null."""
    return F.coalesce(F.pmod(salt, count_col), F.lit(0))


def _explode_salts(count_col: str) -> Column:
    """Generate one row for each of the key's `count_col` salt buckets."""
    return F.explode(F.sequence(F.lit(0), F.coalesce(F.col(count_col) - 1, F.lit(0))))
