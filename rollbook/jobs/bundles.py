"""Jobs that decode, merge and store file bundles. An invalid bundle never fails the batch."""

import posixpath
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.buckets import BucketStore
from rollbook.functions.payloads import byte_size
from rollbook.operators.dedupe import keep_last_per_key
from rollbook.operators.joins import null_safe_join
from rollbook.operators.partitioning import (
    repartition_across_tasks,
    repartition_if_needed,
)
from rollbook.plans.bundles import (
    FILE_KEYS,
    FILES_PER_BUNDLE,
    LOCATION_SCHEME,
    decode_files,
    judge_bundles,
    target_location,
)
from rollbook.plans.merge_pieces import build_ordered_chunks
from rollbook.plans.merges import merge_valid_bundles
from rollbook.sinks.files import write_files
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.path_index import PathIndex
from rollbook.sinks.publish import publish_with_rejects
from rollbook.sources.files import with_file_bytes

STORE_FOLDER = "object_store"


def publish_decoded_files(bundle_files: DataFrame, output: str) -> DataFrame:
    """Publish each file's text to `<output>/decoded_files`, with undecodable files as rejects."""
    return publish_with_rejects(
        decode_files(bundle_files),
        lambda files: files.filter(F.col("status") != "ok").select(
            *FILE_KEYS, "file_name", "status"
        ),
        posixpath.join(output, "decoded_files"),
    )


def publish_merged_bundles(
    bundles: DataFrame,
    bundle_files: DataFrame,
    output: str,
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Publish each bundle's text, location and size, or its error, to `<output>/merged_bundles`."""
    with storage.staged(
        judge_bundles(bundles, bundle_files, files_per_bundle)
    ) as validated:
        results = merge_valid_bundles(validated, bundle_files).select(
            "bundle_id", "error", "merged_as", "location", "content", "file_size"
        )

        def build_rejects(stored: DataFrame) -> DataFrame:
            failed = stored.select("bundle_id", "error").dropna(subset="error")
            return validated.drop("error").join(failed, "bundle_id")

        return publish_with_rejects(
            results, build_rejects, posixpath.join(output, "merged_bundles")
        )


class ObjectStore:
    """Incrementally stores merged bundles as files at `<location>/files/<destination>/<key>`.

    Files are streamed from chunks, so their size is not limited. Each is atomically renamed into
    place, and the manifest is updated once all are written. To recover from an interrupted run,
    rerun the same bundles. `objects` records the bundle at each location, and `rejects` the bundles
    whose latest attempt was rejected. A run scans neither table: it looks up only its own keys and
    their parent directories in a path index.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.objects = KeyedTable(spark, f"{location}/manifest/objects", ["location"])
        self.rejects = KeyedTable(spark, f"{location}/manifest/rejects", ["bundle_id"])
        self._paths = PathIndex(spark, f"{location}/manifest/paths")
        self._location = location
        self._files = posixpath.join(location, "files")

    @storage.tidy()
    def add(
        self,
        bundles: DataFrame,
        bundle_files: DataFrame,
        files_per_bundle: int = FILES_PER_BUNDLE,
    ) -> DataFrame:
        """Store the valid bundles, overwriting only their target locations.

        If several bundles target the same location, only the latest submission is merged and
        stored. Returns the rows that this run upserted into `objects`.
        """
        with storage.workspace(bundles.sparkSession) as materialize:
            validated = materialize(
                judge_bundles(bundles, bundle_files, files_per_bundle)
            )
            is_valid = F.col("error").isNull()
            latest = materialize(
                self._indexed().claim(
                    materialize(
                        _with_object_key(_latest_bundle_per_location(validated))
                    ),
                    materialize,
                )
            )
            write_files(
                _build_file_chunks(latest, bundle_files, materialize),
                self._files,
                self._location,
            )
            upserted = self.objects.upsert(
                latest.select("location", "bundle_id", "writes", "path")
            )
            self.rejects.upsert(
                validated.filter(~is_valid), cleared=validated.filter(is_valid)
            )
        return upserted

    def read(self) -> DataFrame:
        """Return the `objects` manifest with each file's contents in `file_bytes`."""
        return with_file_bytes(
            repartition_if_needed(self.objects.read(), "path"), self._files
        )

    def get(self, lookups: DataFrame) -> DataFrame:
        """Add the `file_bytes` at each row's `location`, or null, without reading the manifest."""
        located = self._indexed().locate(_with_object_key(lookups))
        return with_file_bytes(
            repartition_across_tasks(located, "path"), self._files
        ).drop("key", "path")

    def _indexed(self) -> PathIndex:
        """Return the path index, backfilling it from the manifest if it does not exist yet."""
        if self._paths.is_new() and self.objects.commits():
            with storage.workspace(self.objects.spark) as materialize:
                self._paths.claim(
                    self.objects.read().select(F.col("path").alias("key")), materialize
                )
        return self._paths


def publish_bundle_objects(
    bundles: DataFrame,
    bundle_files: DataFrame,
    output: str,
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Add the bundles to the `ObjectStore` at `<output>/object_store`.

    Returns one row per location in the store, with the `content` read back from its file.
    """
    store = ObjectStore(bundles.sparkSession, posixpath.join(output, STORE_FOLDER))
    store.add(bundles, bundle_files, files_per_bundle)
    return store.read().select(
        "location",
        "bundle_id",
        "writes",
        F.col("file_bytes").cast("string").alias("content"),
        byte_size("file_bytes").alias("file_size"),
    )


def upload_bundles(
    bundles: DataFrame,
    bundle_files: DataFrame,
    store: str,
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Upload each merged bundle to its target bucket in the `BucketStore` at `store`.

    Returns one row per bundle with its uploaded `location`, or a validation or upload `error`.
    If several bundles target the same location, only the latest submission is marked `is_current`
    and has a `file_size`.
    """
    spark = bundles.sparkSession
    buckets = BucketStore(spark, store)
    scratch_root = storage.scratch_root(spark)
    with storage.workspace(spark) as materialize, storage.temporary_folder(
        spark, scratch_root
    ) as staging_dir:
        validated = materialize(judge_bundles(bundles, bundle_files, files_per_bundle))
        latest = materialize(
            _latest_bundle_per_location(validated).withColumn(
                "path", F.col("bundle_id").cast("string")
            )
        )
        chunks = materialize(_build_file_chunks(latest, bundle_files, materialize))
        write_files(chunks, staging_dir)
        file_sizes = chunks.groupBy("path").agg(
            F.sum(byte_size("file_bytes")).alias("file_size")
        )
        key_parts = F.split("key", "/", 2)
        files = _with_object_key(latest).withColumns(
            {"bucket": key_parts[0], "key": key_parts[1]}
        )
        uploaded = materialize(
            buckets.put(
                repartition_across_tasks(files.join(file_sizes, "path"), "path"),
                staging_dir,
            )
        )

        result_struct = F.struct(
            "bundle_id", buckets.location().alias("address"), "file_size", "fault"
        )
        upload_results = uploaded.select("location", result_struct.alias("stored"))
        targets = validated.withColumn("location", target_location())
        error = F.coalesce("error", F.concat(F.lit("upload failed: "), "stored.fault"))
        is_current = error.isNull() & F.equal_null("bundle_id", "stored.bundle_id")
        return storage.stage(
            null_safe_join(targets, upload_results, ["location"]).select(
                "bundle_id",
                error.alias("error"),
                F.when(error.isNull(), F.col("stored.address")).alias("location"),
                is_current.alias("is_current"),
                F.when(is_current, F.col("stored.file_size")).alias("file_size"),
            )
        )


def build_store_history(
    store: ObjectStore, runs: Sequence[DataFrame], bundle_files: DataFrame
) -> DataFrame:
    """Add each run's bundles in order and return a snapshot of the stored files after each run.

    `action` indicates whether that run 'created', 'replaced' or 'kept' the object.
    """
    action = (
        F.when(F.isnull("before"), "created")
        .when(F.col("before") == F.col("bundle_id"), "kept")
        .otherwise("replaced")
    )
    snapshots = []
    for run_no, bundles in enumerate(runs, start=1):
        before = store.objects.read(like=bundles.withColumn("location", F.lit("")))
        before = before.select("location", F.col("bundle_id").alias("before"))
        store.add(bundles, bundle_files)
        after = store.read().select(
            "location",
            "bundle_id",
            byte_size("file_bytes").alias("file_size"),
            F.sha2("file_bytes", 256).alias("checksum"),
        )
        snapshot = after.join(before, "location", "left").select(
            F.lit(run_no).alias("run_no"),
            "location",
            action.alias("action"),
            *after.columns[1:],
        )
        snapshots.append(storage.stage(snapshot))
    return reduce(DataFrame.union, snapshots)


def _latest_bundle_per_location(validated: DataFrame) -> DataFrame:
    """Return the latest valid bundle per `location`, with the valid bundle count as `writes`."""
    valid_bundles = validated.filter(F.isnull("error")).withColumn(
        "location", target_location()
    )
    sort_key = F.struct("submitted_at", "bundle_id")
    return keep_last_per_key(
        valid_bundles, ["location"], sort_key, F.count("*").alias("writes")
    )


def _build_file_chunks(
    bundles: DataFrame, bundle_files: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Return each bundle's merged text as binary chunks for `write_files`, keyed by `path`."""
    chunks = build_ordered_chunks(bundles, bundle_files, materialize)
    chunks_with_path = null_safe_join(
        chunks, bundles.select("bundle_id", "path"), ["bundle_id"]
    )
    return chunks_with_path.select(
        "path", "piece_no", F.col("piece").cast("binary").alias("file_bytes")
    )


def _with_object_key(objects: DataFrame) -> DataFrame:
    key = F.substr("location", F.lit(len(LOCATION_SCHEME) + 1))
    return objects.withColumn(
        "key", F.when(F.col("location").startswith(LOCATION_SCHEME), key)
    )
