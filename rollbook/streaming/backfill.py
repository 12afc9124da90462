"""Backfill a streaming job from stored tables."""

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.concurrency import run_concurrently
from rollbook.session import SMALL_PARTITION_CONF, defaults
from rollbook.sinks.publish import publishing
from rollbook.streaming.job import StreamJob


def backfill(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    input_dir: str,
    steps: int = 3,
    files_per_batch: int | None = None,
) -> None:
    """Replay all rows of the job's input tables into `input_dir`, in arrival order.

    The history is split into `steps` periods of roughly equal size. For each period, the job
    resumes from its checkpoint, processes the period in bounded micro-batches, and stops. New files
    can then land in the same directory. To resume an interrupted backfill, call this function
    again with the same arguments.
    """
    spark = job.spark
    staging_dir = posixpath.join(input_dir, "_backfill")
    if not storage.exists(spark, staging_dir):
        _split_into_periods(
            {name: tables[name] for name in job.inputs}, staging_dir, steps
        )
    for step in range(steps):
        for name in job.inputs:
            partition_dir = posixpath.join(staging_dir, name, f"period={step}")
            target_dir = posixpath.join(input_dir, name, f"backfill-{step}")
            if storage.exists(spark, partition_dir):
                storage.rename(spark, partition_dir, target_dir)
            elif step == 0:
                # An input with no history still needs a directory, and the job needs a first batch.
                tables[name].limit(0).write.mode("ignore").parquet(target_dir)
        job.catch_up(input_dir, files_per_batch)


def _split_into_periods(
    tables: Mapping[str, DataFrame], location: str, steps: int
) -> None:
    spark = next(iter(tables.values())).sparkSession
    period = _arrival_period(list(tables.values()), steps)
    # Allow more concurrent writers than periods, or Spark sorts each task's whole split by period.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(steps + 1)}
    with publishing(spark, location) as temp_dir, defaults(
        spark, writer_conf | SMALL_PARTITION_CONF
    ):

        def write_partitioned(name: str) -> None:
            history = tables[name].withColumn("period", period)
            history.write.partitionBy("period").parquet(posixpath.join(temp_dir, name))

        run_concurrently(spark, *(partial(write_partitioned, name) for name in tables))


def _arrival_period(tables: Sequence[DataFrame], steps: int) -> Column:
    """Return a zero-based period index from approximate `received_at` quantiles across `tables`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    epoch_seconds = F.timestamp_diff("SECOND", epoch, "received_at")
    arrival_times = reduce(
        DataFrame.union, (table.select("received_at") for table in tables)
    )
    probabilities = [step / steps for step in range(1, steps + 1)]
    quantiles = (
        arrival_times.agg(
            F.percentile_approx(epoch_seconds, probabilities, 10 * steps)
        ).first()[0]
        or []
    )
    cutoffs = (
        F.timestamp_add("SECOND", F.lit(quantile), epoch) for quantile in quantiles[:-1]
    )
    return sum(
        ((F.col("received_at") > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
