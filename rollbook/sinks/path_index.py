"""Map object keys to conflict-free file paths using a persistent index of files and folders.

Object stores allow keys that filesystems do not: empty, '.' and '..' segments, very long names, and
keys that are the parent folder of another key. These get an escaped name with a hash suffix, as do
keys nested under an existing file. An indexed path never switches between file and folder, so a key
always maps to the same path, and resolving it only requires looking up its own prefixes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import (
    collect_if_small,
    null_safe_join,
    key_multi_range_filter,
)
from rollbook.sinks.keyed_table import KeyedTable

# Folder for objects whose keys cannot be used as file paths.
ESCAPED_FOLDER = "%escaped"
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 1_024
# Up to this many prefixes cost one page read each; larger lookups are merged into this many ranges.
_PAGE_READS = 256


class PathIndex:
    """An append-only index of each `prefix` in use, with an `is_file` flag.

    Each commit is globally sorted by `hash`, so a prefix lookup reads one Parquet page per commit.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._entries = KeyedTable(spark, location, keys=(), sort_by=["hash"])

    def is_new(self) -> bool:
        """Return whether the index has no commits yet."""
        return not self._entries.commits()

    def claim(
        self, objects_df: DataFrame, materialize: storage.Materializer
    ) -> DataFrame:
        """Add a `path` column to `objects_df` and record the new paths in the index.

        `objects_df` must be materialized and unique by `key`. Call this before writing the files.
        Claiming a path without ever writing it is harmless.
        """
        prefixes_df = materialize(
            _explode_prefixes(
                objects_df.filter(_is_safe_path(F.col("key"))).select("key")
            )
        )
        existing_df = materialize(self.look_up(prefixes_df))
        # Existing paths keep their type. A new path becomes a folder if any key needs it as one.
        path_types_df = prefixes_df.groupBy("prefix").agg(
            F.every("is_file").alias("is_free")
        )
        path_types_df = null_safe_join(
            path_types_df, existing_df.toDF("prefix", "was_file"), ["prefix"]
        )
        has_conflict = F.col("is_file") != F.coalesce("was_file", "is_free")
        flagged_df = materialize(
            null_safe_join(prefixes_df, path_types_df, ["prefix"]).withColumn(
                "clashes", has_conflict
            )
        )
        conflicts_df = flagged_df.filter("clashes").select("key", "clashes").distinct()

        is_new_entry = F.isnull("was_file") & F.isnull("clashes")
        new_entries_df = null_safe_join(
            flagged_df.drop("clashes"), conflicts_df, ["key"]
        ).filter(is_new_entry)
        self._entries.upsert(
            materialize(new_entries_df.select("hash", "prefix", "is_file").distinct())
        )

        path = _key_to_path(_is_safe_path(F.col("key")) & F.isnull("clashes"))
        return (
            null_safe_join(objects_df, conflicts_df, ["key"])
            .withColumn("path", path)
            .drop("clashes")
        )

    def locate(self, objects_df: DataFrame) -> DataFrame:
        """Add the `path` for each `key` in the materialized `objects_df`; the file may not exist."""
        lookup_df = objects_df.select(
            F.xxhash64("key").alias("hash"), F.col("key").alias("prefix")
        )
        joined_df = null_safe_join(
            objects_df, self.look_up(lookup_df).toDF("key", "is_file"), ["key"]
        )
        return joined_df.withColumn("path", _key_to_path(F.col("is_file"))).drop(
            "is_file"
        )

    def look_up(self, prefixes_df: DataFrame) -> DataFrame:
        """Return index entries (prefix, is_file) for the materialized `prefixes_df` (hash, prefix)."""
        if self.is_new():
            return prefixes_df.select("prefix", F.lit(True).alias("is_file")).limit(0)
        lookup_df = prefixes_df.select("hash", "prefix")
        hashes = collect_if_small(lookup_df.select("hash").distinct())
        hash_filter = (
            None
            if hashes is None
            else key_multi_range_filter("hash", hashes["hash"], _PAGE_READS)
        )
        return self._entries.read(among=lookup_df, within=hash_filter).drop("hash")


def _key_to_path(is_valid_path: Column) -> Column:
    escaped_path = F.format_string(
        "%s/%.160s-%s", F.lit(ESCAPED_FOLDER), F.url_encode("key"), F.sha2("key", 256)
    )
    return F.when(is_valid_path, F.col("key")).otherwise(escaped_path)


def _is_safe_path(key: Column) -> Column:
    segments = F.split(key, "/")
    return (
        (F.octet_length(key) <= _MAX_PATH_BYTES)
        & ~key.rlike(r"[\x00-\x1F\\:]")
        & (segments[0] != ESCAPED_FOLDER)
        & F.forall(
            segments,
            lambda segment: ~segment.isin("", ".", "..")
            & (F.octet_length(segment) <= _MAX_NAME_BYTES),
        )
    )


def _explode_prefixes(keys_df: DataFrame) -> DataFrame:
    """Explode each key into one row per ancestor folder, plus one for the file itself."""
    depth = F.explode(F.sequence(F.lit(1), F.size(F.split("key", "/")))).alias("depth")
    prefix = F.call_function("substring_index", "key", F.lit("/"), "depth")
    return keys_df.select("key", depth).select(
        "key",
        prefix.alias("prefix"),
        F.xxhash64(prefix).alias("hash"),
        (prefix == F.col("key")).alias("is_file"),
    )
