"""Prefix sums and row numbers within ordered groups, without sorting a whole group in one task.

If the sort key is an integer, its high bits split each group into blocks of bounded size. This
needs no sampling and is deterministic across task retries. Any other ordering is first converted to
such a key and materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import null_safe_join

_BLOCK_BITS = 12
# `monotonically_increasing_id` stores the row index in this many low bits, below the partition id.
_TASK_ROW_BITS = 33


def add_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    order_bits: int = 32,
) -> DataFrame:
    """Add `preceding`: the sum of `weight_col` over the group's rows with a lower `order_col`.

    `order_col` must be an integer of `order_bits` bits, unique within its group, which limits each
    window to 2 ** (order_bits / 2) rows. Without `group_cols`, Spark warns about an unpartitioned
    window, but that window holds only the block totals.
    """

    def exclusive_sum(partition_cols: Sequence[str], sort_col: str) -> Column:
        return F.sum(weight_col).over(
            Window.partitionBy(*partition_cols).orderBy(sort_col)
        ) - F.col(weight_col)

    block_keys = [*group_cols, "_span"]
    df = df.withColumn("_span", F.shiftright(order_col, order_bits // 2))
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(*block_keys, exclusive_sum(group_cols, "_span").alias("_span_start"))
    )
    local_sums_df = df.withColumn("preceding", exclusive_sum(block_keys, order_col))
    return (
        null_safe_join(local_sums_df, block_offsets, block_keys)
        .withColumn("preceding", F.col("_span_start") + F.col("preceding"))
        .drop("_span", "_span_start")
    )


def add_sorted_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    materialize: storage.Materializer,
) -> DataFrame:
    """Like `add_prefix_sum`, but ordered by arbitrary columns. `df` should be materialized.

    Ties are broken by stored row order, so even a heavily duplicated sort key is spread over many
    tasks.
    """
    tagged_df = df.withColumns(
        {"_weight": weight, "_origin": F.monotonically_increasing_id()}
    )
    sorted_df = tagged_df.orderBy(*group_cols, *order_cols, "_origin").drop("_origin")
    indexed_df = materialize(
        sorted_df.withColumn("_order", F.monotonically_increasing_id())
    )
    summed_df = add_prefix_sum(
        indexed_df, group_cols, "_order", "_weight", 2 * _TASK_ROW_BITS
    )
    return summed_df.drop("_order", "_weight")


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: the 1-based row number within each group.

    `order_col` must be an integer, unique within its group. `df` is read more than once but fully
    shuffled only once, and the output comes in runs of consecutive row numbers.
    """
    # A single struct key matches null groups, and lets the join and the window share a shuffle.
    block_key = F.struct(
        *group_cols, F.shiftright(order_col, _BLOCK_BITS).alias("_block_no")
    )
    df = df.withColumn("_block", block_key)
    block_sizes = (
        df.groupBy("_block").agg(F.count("*").alias("_size")).select("_block.*", "*")
    )
    block_offsets = add_prefix_sum(
        block_sizes, group_cols, "_block_no", "_size", 64 - _BLOCK_BITS
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(order_col)
    )
    return (
        df.withColumn(output_col, local_row_number)
        .join(block_offsets.select("_block", "preceding"), "_block", "left")
        .withColumn(output_col, F.col("preceding") + F.col(output_col))
        .drop("_block", "preceding")
    )
