"""Distributed file listing and manifest-driven reads of whole files.

Spark's built-in whole-file source skips empty files and names that start with '_' or '.', so it
cannot distinguish an empty file from a missing one.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rollbook import storage
from rollbook.functions.payloads import byte_size, to_payload
from rollbook.operators.partitioning import (
    repartition_across_tasks,
    repartition_if_needed,
)

_BATCH_BYTES = 16 << 20
_BATCH_ENTRIES = 10_000
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "is_folder": pa.bool_()}
)


def list_files(
    spark: SparkSession,
    folder: str,
    suffix: str,
    materialize: storage.Materializer = storage.stage,
) -> DataFrame:
    """Return a manifest of the files under `folder` whose lowercased path ends in `suffix`.

    The manifest is stored with `materialize` and has each file's relative `path` and `modified_at`.
    """
    is_match = ~F.col("is_folder") & F.lower("path").endswith(suffix)
    with storage.workspace(spark) as materialize_temp:
        entries = reduce(
            DataFrame.union, list_entries_by_depth(spark, folder, materialize_temp)
        )
        return materialize(entries.where(is_match).drop("is_folder"))


def list_entries_by_depth(
    spark: SparkSession, folder: str, materialize: storage.Materializer
) -> Iterator[DataFrame]:
    """List `folder` breadth-first, yielding the entries (path, modified_at, is_folder) per level.

    Folders are repartitioned at each level to spread the work across all tasks regardless of the
    tree's shape. A task holds the direct children of only one folder in memory at a time.
    """
    root_address = storage.address(spark, folder)
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"the folder {folder} does not exist")

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = root_address.open()
        listing = []
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for info in filesystem.get_file_info(
                FileSelector(posixpath.join(root, path))
            ):
                listing.append(info)
                if len(listing) == _BATCH_ENTRIES:
                    yield _listing_to_batch(listing, root)
                    listing = []
        yield _listing_to_batch(listing, root)

    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    pending_folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        yield (
            entries := materialize(pending_folders.mapInArrow(list_children, schema))
        )
        folders = entries.where("is_folder").select("path")
        if folders.isEmpty():
            return
        pending_folders = repartition_across_tasks(folders, "path")


def with_mapped_columns(
    df: DataFrame,
    columns: Sequence[str],
    map_rows: Callable[[Iterator[dict]], Iterator[dict]],
    result_schema: pa.Schema,
) -> DataFrame:
    """Apply `map_rows` to `columns` on the executors and append the `result_schema` columns.

    Results are emitted in batches to bound the total size of their `file_bytes`.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, result in enumerate(
                map_rows(iter(batch.select(columns).to_pylist())), start=1
            ):
                results.append(result)
                buffered_bytes += len(result.get("file_bytes") or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    result_batch = pa.RecordBatch.from_pylist(results, result_schema)
                    arrays = (
                        batch[end - len(results) : end].columns + result_batch.columns
                    )
                    yield pa.record_batch(
                        arrays, batch.schema.names + result_schema.names
                    )
                    results, buffered_bytes = [], 0

    return df.mapInArrow(
        map_partition, StructType([*df.schema, *from_arrow_schema(result_schema)])
    )


def with_file_bytes(manifest: DataFrame, folder: str) -> DataFrame:
    """Add `file_bytes`: the content of the file at each row's `path` within `folder`.

    The value is null if the path is null, does not point to a file, or escapes the folder.
    """
    root_address = storage.address(manifest.sparkSession, folder)

    def read_files(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, root = root_address.open()
        return (
            {"file_bytes": _read_file(filesystem, root, row["path"])} for row in rows
        )

    return with_mapped_columns(
        manifest, ["path"], read_files, pa.schema({"file_bytes": pa.binary()})
    )


def read_payloads(manifest: DataFrame, folder: str) -> DataFrame:
    """Read a materialized manifest's files as base64, with `status` 'ok', 'empty' or 'missing'."""
    size = byte_size("file_bytes")
    status = F.when(size.isNull(), "missing").when(size == 0, "empty").otherwise("ok")
    return (
        with_file_bytes(repartition_if_needed(manifest, "path"), folder)
        .withColumns(
            {"status": status, "byte_size": size, "payload": to_payload("file_bytes")}
        )
        .drop("path", "file_bytes")
    )


def _listing_to_batch(listing: list[FileInfo], root: str) -> pa.RecordBatch:
    columns = {
        "path": [posixpath.relpath(info.path, root) for info in listing],
        "modified_at": [(info.mtime_ns or 0) // 1_000 for info in listing],
        "is_folder": [info.type == FileType.Directory for info in listing],
    }
    return pa.record_batch(columns, _LISTING_SCHEMA)


def _read_file(filesystem: FileSystem, root: str, path: str | None) -> bytes | None:
    if not path or path.startswith("/") or ".." in path.split("/"):
        return None
    location = posixpath.join(root, path)
    if filesystem.get_file_info(location).type != FileType.File:
        return None
    with filesystem.open_input_file(location) as stream:
        return stream.read()
