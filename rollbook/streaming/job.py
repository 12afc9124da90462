"""Base class for the streaming jobs.

Parquet files land in `<input_dir>/<table>/`. The jobs use no watermark, because rows that arrive
months late must still be included. Each micro-batch is committed under its batch id, so replaying
it after a restart is idempotent.
"""

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook import storage
from rollbook.concurrency import run_concurrently
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import TABLE_SCHEMAS
from rollbook.session import SMALL_PARTITION_CONF, ROCKSDB_STATE_CONF, defaults
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.publish import publishing

BYTES_PER_BATCH = 256 << 30


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under `location`.

    Tables used for lookups have one bucket per shuffle partition. As with Spark's state store,
    the count is fixed by the session's setting when the job is first created.
    """

    inputs: Sequence[str]
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.rules = rules
        self.location = location
        self.result = self._table("result", self.keys)

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        The query stops once it has caught up, unless `trigger_interval` (e.g. '1 minute') is set.
        A micro-batch reads up to `files_per_batch` files per input, or about `BYTES_PER_BATCH`
        bytes by default.
        """
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        streams = (
            reader.schema(TABLE_SCHEMAS[name]).parquet(posixpath.join(input_dir, name))
            for name in self.inputs
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        # The query copies the session config when it starts.
        with defaults(self.spark, ROCKSDB_STATE_CONF | SMALL_PARTITION_CONF):
            return (
                self._changes(*streams)
                .writeStream.outputMode("update")
                .foreachBatch(storage.tidy()(self._apply))
                .option("checkpointLocation", posixpath.join(self.location, "progress"))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process everything that has arrived since the last run."""
        self.start(input_dir, files_per_batch).awaitTermination()

    @abstractmethod
    def _changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds `_apply`, given one stream per input."""

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. By default, upsert its rows into the result table."""
        if self.result.has_commit(batch_id):
            # The batch must still be computed, or its aggregation state would not be saved.
            batch.write.format("noop").mode("append").save()
        else:
            self.result.upsert(batch, number=batch_id)

    def _commit_all(
        self, changes: Sequence[tuple[KeyedTable, DataFrame]], batch_id: int
    ) -> None:
        """Commit upserts concurrently. They must not depend on one another."""
        commits = (
            partial(table.upsert, updates, number=batch_id)
            for table, updates in changes
        )
        run_concurrently(self.spark, *commits)

    def _table(
        self, name: str, keys: Sequence[str], looked_up_by: str | None = None
    ) -> KeyedTable:
        location = posixpath.join(self.location, name)
        if not looked_up_by:
            return KeyedTable(self.spark, location, keys)
        bucket_count_path = posixpath.join(location, "_buckets")
        if not storage.exists(self.spark, bucket_count_path):
            with publishing(self.spark, bucket_count_path) as temp_path:
                num_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
                storage.write_text(self.spark, temp_path, num_partitions)
        num_buckets = int(storage.read_text(self.spark, bucket_count_path))
        return KeyedTable(
            self.spark, location, keys, looked_up_by=looked_up_by, buckets=num_buckets
        )
