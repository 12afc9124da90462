"""Download and upload objects by bucket and key on executors, reporting errors per row."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.addresses import Address, ResolvedPath, is_safe_relative_path
from rollbook.sources.files import with_mapped_columns

_STORAGE_ERRORS = (OSError, ValueError, pa.ArrowException)


class BucketStore:
    """Buckets under `store`: a bare scheme like `s3a://`, or a folder with a subfolder per bucket."""

    def __init__(self, spark: SparkSession, store: str):
        self._store = store
        self._address = storage.address(spark, store)

    def location(self) -> Column:
        """Return the object URI built from each row's `bucket` and `key`."""
        return F.concat(
            F.lit(posixpath.join(self._store, "")), "bucket", F.lit("/"), "key"
        )

    def fetch(self, objects_df: DataFrame) -> DataFrame:
        """Download each row's `bucket` and `key` into `file_bytes`, recording errors in `fault`."""
        store = self._address

        def download(rows: Iterator[dict]) -> Iterator[dict]:
            resolve_path = _make_path_resolver(store)
            for row in rows:
                try:
                    filesystem, path = resolve_path(**row)
                    with filesystem.open_input_file(path) as file:
                        yield {"file_bytes": file.read()}
                except FileNotFoundError:
                    yield {"fault": f"there is no object {row['key']!r}"}
                except _STORAGE_ERRORS as exc:
                    yield {"fault": str(exc)}

        output_schema = pa.schema({"file_bytes": pa.binary(), "fault": pa.string()})
        return with_mapped_columns(
            objects_df, ["bucket", "key"], download, output_schema
        )

    def put(self, files_df: DataFrame, folder: str) -> DataFrame:
        """Upload each row's `path` in `folder` to its `bucket` and `key`; errors go in `fault`.

        Each object is replaced atomically. Materialize the result, or every action uploads again.
        """
        store = self._address
        source_address = storage.address(files_df.sparkSession, folder)

        def upload(rows: Iterator[dict]) -> Iterator[dict]:
            resolve_path, (source_fs, root) = (
                _make_path_resolver(store),
                source_address.open(),
            )
            for row in rows:
                with source_fs.open_input_file(
                    posixpath.join(root, row["path"])
                ) as file:
                    try:
                        _replace(*resolve_path(row["bucket"], row["key"]), file)
                        yield {}
                    except _STORAGE_ERRORS as exc:
                        yield {"fault": str(exc)}

        output_schema = pa.schema({"fault": pa.string()})
        return with_mapped_columns(
            files_df, ["path", "bucket", "key"], upload, output_schema
        )


def _make_path_resolver(
    store: Address,
) -> Callable[[str | None, str | None], ResolvedPath]:
    """Return a resolver that opens buckets separately, as endpoints and credentials may differ."""
    open_bucket = lru_cache(maxsize=64)(lambda bucket: store.child(bucket).open())

    def resolve_path(bucket: str | None, key: str | None) -> ResolvedPath:
        if not is_safe_relative_path(bucket) or "/" in bucket:
            raise ValueError(f"{bucket!r} is not the name of a bucket")
        if not is_safe_relative_path(key):
            raise ValueError(
                "no key is given" if key is None else f"{key!r} is not a usable key"
            )
        filesystem, root = open_bucket(bucket)
        return filesystem, posixpath.join(root, key)

    return resolve_path


def _replace(filesystem: FileSystem, path: str, content: pa.NativeFile) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"_attempt-{uuid.uuid4().hex}")
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.upload(content)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
