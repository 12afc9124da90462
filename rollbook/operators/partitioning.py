"""Repartitioning helpers for rows that cost far more to process than their size suggests."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

GROUPS_PER_TASK = 500_000


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than there are cores.

    A scan with enough partitions is returned unchanged, so large inputs are never shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute small but expensive-to-process rows across all tasks.

    An explicit partition count stops adaptive query execution from coalescing the small partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism), *keys
    )


def group_by_high_cardinality(
    df: DataFrame, keys: Sequence[str], max_groups: int
) -> GroupedData:
    """Like `df.groupBy(*keys)`, for up to about `max_groups` groups that are mostly very small.

    Partial aggregation would hold nearly a whole input split in memory, uncompressed, so the rows
    are first repartitioned to about `GROUPS_PER_TASK` groups per task. Including the source
    partition id spreads hot keys across tasks.
    """
    if max_groups > GROUPS_PER_TASK:
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(math.ceil(max_groups / GROUPS_PER_TASK), cores)
        df = df.repartition(n_partitions, *keys, F.spark_partition_id())
    return df.groupBy(*keys)
