"""Deduplicate to one complete row per key, selected by an ordering.

These operators use aggregations rather than windows. Partial aggregation means a hot key shuffles
only one row per task, unused columns are pruned, and streaming DataFrames are supported too.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import quoted


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return each key's row with the lowest `order_by`, plus `extra_aggs` over all its rows.

    `order_by` must be non-null and unique within each key. Null is treated as a valid key.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by, extra_aggs)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Like `keep_first_per_key`, but return the row with the highest `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by, extra_aggs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    aggs = [
        agg_fn(quoted(name), order_by).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs, *extra_aggs)
