"""Row numbering in file order for parallel scans.

Spark divides files into *splits* and reads each sequentially, so a row's position follows from its
split and its offset within it. Splits are sorted as a DataFrame, without collecting the paths to
the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import broadcast_if_small
from rollbook.operators.ordering import add_sorted_prefix_sum

SPLIT_KEYS = ("_path", "_start")
# Split tables get a higher broadcast threshold than other lookups, to avoid shuffling whole files.
SPLIT_TOLERANCE = 16


def split_position_columns() -> dict[str, Column]:
    """Return a file scan's `SPLIT_KEYS` columns and a `_place` that increments within a split."""
    return {
        "_path": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
        "_place": F.monotonically_increasing_id(),
    }


def with_row_id(scan: DataFrame, file_format: str) -> DataFrame:
    """Add a 1-based `row_id`, ordered by file path and then by position within the file.

    Only Parquet exposes a row index. Other formats are first materialized with their split keys,
    because split boundaries can change between scans as executors are added or removed.
    """
    if file_format == "parquet":
        file_positions = {"_start": F.lit(0), "_place": F.col("_metadata.row_index")}
        df = scan.withColumns(split_position_columns() | file_positions)
    else:
        df = storage.stage(scan.withColumns(split_position_columns()))
    with storage.workspace(scan.sparkSession) as materialize:
        aggregates = F.count("*").alias("size"), F.min("_place").alias("first")
        splits = materialize(df.groupBy(*SPLIT_KEYS).agg(*aggregates))
        splits = add_sorted_prefix_sum(
            splits, [], SPLIT_KEYS, F.col("size"), materialize
        )
        offset = (F.col("preceding") + 1 - F.col("first")).alias("_shift")
        split_offsets = storage.stage(splits.select(*SPLIT_KEYS, offset))
    return (
        df.join(broadcast_if_small(split_offsets, SPLIT_TOLERANCE), list(SPLIT_KEYS))
        .withColumn("row_id", F.col("_place") + F.col("_shift"))
        .drop(*SPLIT_KEYS, "_place", "_shift")
    )
