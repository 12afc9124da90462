"""Write binary content unchanged to named files from Spark tasks."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.addresses import Address, is_safe_relative_path
from rollbook.storage import address, temporary_folder


class TaskOutput:
    """Writes files to an output folder from within a Spark task.

    Each file is written under a unique name in the attempts folder and renamed when complete, so
    failed, retried or speculative tasks leave no partial or duplicate output.
    """

    def __init__(self, spark: SparkSession, folder: str, attempts_folder: str):
        self._addresses = [
            address(spark, location) for location in (folder, attempts_folder)
        ]
        self._filesystem = None

    @contextmanager
    def open(self, path: str) -> Iterator[pa.NativeFile]:
        """Open an output stream for `path`, relative to the output folder."""
        if not is_safe_relative_path(path):
            raise ValueError(f"{path!r} is not a path inside the output folder")
        if self._filesystem is None:
            self._connect()
        temp_path = posixpath.join(self._attempts, uuid.uuid4().hex)
        with self._filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        target_path = posixpath.join(self._folder, path)
        self._make_folder(posixpath.dirname(target_path))
        self._filesystem.move(temp_path, target_path)

    def _connect(self) -> None:
        """Open the filesystem. Runs once per task, on that task's copy of this object."""
        (self._filesystem, self._folder), (_, attempts_folder) = map(
            Address.open, self._addresses
        )
        self._attempts = posixpath.join(attempts_folder, uuid.uuid4().hex)
        self._make_folder = lru_cache(maxsize=1_024)(self._filesystem.create_dir)
        self._make_folder(self._attempts)


def write_files(
    files_df: DataFrame, folder: str, staging_folder: str | None = None
) -> int:
    """Write each row's `file_bytes` to its `path` in `folder` and return the number of files.

    Paths must be unique unless there is a `piece_no` column, in which case rows sharing a path are
    chunks of one file and are written in `piece_no` order. In-progress files are kept in
    `staging_folder`, which defaults to `folder`.
    """
    spark = files_df.sparkSession
    if "piece_no" in files_df.columns:
        files_df = files_df.repartition("path").sortWithinPartitions("path", "piece_no")
    with temporary_folder(spark, staging_folder or folder) as attempts_folder:
        output = TaskOutput(spark, folder, attempts_folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(batch[0].to_pylist(), batch[1])
            )
            file_count = 0
            for file_count, (path, chunks) in enumerate(
                groupby(rows, itemgetter(0)), start=1
            ):
                with output.open(path) as stream:
                    stream.writelines(content.as_buffer() for _, content in chunks)
            yield pa.record_batch({"files": [file_count]})

        counts_df = files_df.select("path", "file_bytes").mapInArrow(
            write_partition, "files bigint"
        )
        return counts_df.agg(F.sum("files")).first()[0] or 0
