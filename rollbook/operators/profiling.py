"""Column statistics, each computed in a single scan of the input tables."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rollbook.functions.numbers import null_to_zero
from rollbook.operators.columns import quoted

COLUMN_KEYS = ("table_name", "column_name")

# 2 ** 14 HyperLogLog registers give distinct counts a standard error below 1%.
SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 256
_RANGE_TYPE = "decimal(21,2)"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, numeric min/max and storage recommendations for every column.

    `integer_bits` is the narrowest signed width that strictly contains the value range, and
    `low_cardinality` flags string columns that would benefit from dictionary encoding.
    """
    columns_df = _list_columns(tables)
    value_counts = (_value_counts(name, df) for name, df in tables.items())
    value = F.col("value")
    row_count = F.col("count")
    data_type = F.col("data_type")
    is_integer = data_type.endswith("int")
    numeric_value = F.when(
        is_integer | data_type.startswith("decimal"), value.try_cast(_RANGE_TYPE)
    )
    profile_df = (
        reduce(DataFrame.union, value_counts)
        .join(F.broadcast(columns_df), ["table_name", "index"])
        .unionByName(columns_df, allowMissingColumns=True)
        .groupBy(*COLUMN_KEYS, "data_type")
        .agg(
            null_to_zero(F.sum(row_count)).alias("total_rows"),
            null_to_zero(F.sum(F.when(value.isNull(), row_count))).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    low, high = F.col("min_value"), F.col("max_value")
    candidate_widths = (
        F.when((low > -(2 ** (bits - 1))) & (high < 2 ** (bits - 1) - 1), bits)
        for bits in (8, 16, 32)
    )
    return profile_df.withColumns(
        {
            "integer_bits": F.when(
                is_integer & low.isNotNull(), F.coalesce(*candidate_widths, F.lit(64))
            ),
            "low_cardinality": F.when(
                data_type == "string", _is_low_cardinality("distinct_values")
            ),
        }
    ).drop("data_type")


def sketch_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts, shuffling only sketches."""

    def build_column_stats(table_name: str, column_name: str) -> Column:
        value = F.col(quoted(column_name))
        # The HLL sketch ignores empty strings, so hash the values to have them counted too.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count(value).alias("filled"),
            F.hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        )

    partial_stats = (
        _group_by_partition_range(df)
        .agg(
            F.array(*(build_column_stats(name, column) for column in df.columns)).alias(
                "columns"
            )
        )
        .select(F.inline("columns"))
        for name, df in tables.items()
    )
    profile_df = (
        reduce(DataFrame.union, partial_stats)
        .unionByName(
            _list_columns(tables).select(*COLUMN_KEYS), allowMissingColumns=True
        )
        .groupBy(*COLUMN_KEYS)
        .agg(
            null_to_zero(F.sum("rows")).alias("total_rows"),
            null_to_zero(F.sum("rows") - F.sum("filled")).alias("null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return profile_df.withColumn(
        "low_cardinality", _is_low_cardinality("distinct_estimate")
    )


def find_heavy_hitters(df: DataFrame, column: Column, min_share: float) -> DataFrame:
    """Use a top-k sketch to find values in at least `min_share` of the non-null rows of `column`.

    The estimation error is below a tenth of `min_share`, so every such value is reported, and none
    whose share is below 80% of `min_share`.
    """
    max_tracked = F.lit(int(50 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("value"), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / min_share))
    )
    return (
        _group_by_partition_range(df.select(column.alias("value")).dropna())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("counted_rows"), top_k.alias("heaviest"))
        .select(
            "counted_rows", F.inline("heaviest").alias("key_value", "rows_estimate")
        )
        .filter(F.col("rows_estimate") >= 0.9 * min_share * F.col("counted_rows"))
        .select("key_value", "counted_rows", "rows_estimate")
    )


def _group_by_partition_range(df: DataFrame) -> GroupedData:
    """Group by partition id range to pre-merge sketches, so no single task receives them all."""
    return df.groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))


def _list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one metadata row per column, so that empty tables are profiled too."""
    columns = [
        {
            "table_name": name,
            "index": index,
            "column_name": column,
            "data_type": data_type,
        }
        for name, df in tables.items()
        for index, (column, data_type) in enumerate(df.dtypes)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(pa.Table.from_pylist(columns))


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count the occurrences of each `value`, cast to string, per column `index`."""
    string_values = F.array(
        *(F.col(quoted(name)).cast("string") for name in df.columns)
    )
    exploded_df = df.select(F.posexplode(string_values).alias("index", "value"))
    return (
        exploded_df.groupBy("index", "value")
        .count()
        .withColumn("table_name", F.lit(table_name))
    )


def _is_low_cardinality(distinct_count_col: str) -> Column:
    return F.col(distinct_count_col) * 2 < F.col("total_rows")
