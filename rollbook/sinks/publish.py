"""Publish output to a fixed location without exposing partial writes to readers.

Output is staged next to its target location and renamed into place. The previous version is
archived under `_superseded`; expiring it is up to the storage owner.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rollbook import storage
from rollbook.sources.csv_files import CSV_OPTIONS
from rollbook.sources.extracts import Source

_WRITE_OPTIONS = {"csv": CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that is renamed to `location` if the block succeeds.

    If the block fails, the staged output is discarded and the published version is unchanged. If a
    run is killed between moving the old version out and the new one in, the next run starts by
    restoring the old version.
    """
    parent, name = posixpath.split(location.rstrip("/"))
    backup_path = posixpath.join(parent, f"_outgoing-{name}")

    def archive_or_restore_backup() -> None:
        if storage.exists(spark, backup_path):
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
            archive_path = posixpath.join(parent, "_superseded", f"{name}-{timestamp}")
            was_replaced = storage.exists(spark, location)
            storage.rename(
                spark, backup_path, archive_path if was_replaced else location
            )

    archive_or_restore_backup()
    with storage.temporary_folder(spark, parent) as temp_folder:
        staging_path = posixpath.join(temp_folder, name)
        yield staging_path
        try:
            if storage.exists(spark, location):
                storage.rename(spark, location, backup_path)
            storage.rename(spark, staging_path, location)
        finally:
            archive_or_restore_backup()


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Publish a Parquet table and read it back from storage."""
    with publishing(df.sparkSession, location) as staging_path:
        df.write.parquet(staging_path)
    return storage.read_materialized(df, location)


def publish_with_rejects(
    df: DataFrame, rejects: DataFrame | Callable[[DataFrame], DataFrame], location: str
) -> DataFrame:
    """Publish `<location>/table` and `<location>/rejects` together and read the table back.

    `rejects` is a DataFrame, or a function that selects rejected rows from the materialized table.
    """
    with publishing(df.sparkSession, location) as staging_path:
        staged_df = storage.store(df, posixpath.join(staging_path, "table"))
        rejects_df = rejects if isinstance(rejects, DataFrame) else rejects(staged_df)
        rejects_df.write.parquet(posixpath.join(staging_path, "rejects"))
    return storage.read_materialized(df, posixpath.join(location, "table"))


def publish_extract(df: DataFrame, target: Source) -> None:
    """Publish a table as CSV, JSON Lines, Parquet or ORC, with options that round-trip values."""
    with publishing(df.sparkSession, target.location) as staging_path:
        options = _WRITE_OPTIONS.get(target.format, {})
        df.write.format(target.format).options(**options).save(staging_path)
