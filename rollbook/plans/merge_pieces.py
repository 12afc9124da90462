"""Chunked version of `plans.merges` for bundles of any size: no bundle is collected in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.json_text import with_json_member_chunks
from rollbook.functions.payloads import byte_size, file_stem
from rollbook.operators.joins import null_safe_join
from rollbook.operators.ordering import add_row_number, add_prefix_sum
from rollbook.plans.bundles import (
    CSV_MERGE,
    FILE_KEYS,
    JSON_MERGE,
    decode_file_text,
    merge_method,
)
from rollbook.plans.merges import format_csv_block, format_titled_block

CHUNK_KEYS = ["bundle_id", "piece_no"]
_PART_KEYS = ["bundle_id", "part"]


def merge_in_chunks(bundles: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Return the merged text, in chunks, of each bundle whose files are all named and decodable.

    Concatenating the chunks in `piece_no` order gives the full text. Each has a `byte_offset`, so
    tasks can write them in parallel as the parts of one object.
    """
    with storage.workspace(bundles.sparkSession) as materialize:
        chunks = build_ordered_chunks(bundles, bundle_files, materialize)
        chunks = storage.stage(chunks.withColumn("byte_size", byte_size("piece")))
    sizes = chunks.select(*CHUNK_KEYS, "byte_size")
    offsets = add_prefix_sum(sizes, ["bundle_id"], "piece_no", "byte_size")
    return chunks.join(
        offsets.select(*CHUNK_KEYS, F.col("preceding").alias("byte_offset")), CHUNK_KEYS
    )


def build_ordered_chunks(
    bundles: DataFrame, bundle_files: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Build the chunks without byte offsets: one per file, or several for a very large JSON file."""
    is_json = F.col("merged_as") == JSON_MERGE
    sources = _get_chunk_sources(bundles, bundle_files).withColumns(
        {
            "member": F.when(is_json, F.col("text")),
            "text": F.when(~is_json, F.col("text")),
        }
    )
    part_sort_key = F.shiftleft(F.col("file_no").cast("bigint"), 31) + F.col("part_no")
    parts = materialize(
        with_json_member_chunks(sources, "stem", "member").withColumn(
            "part", part_sort_key
        )
    )
    return parts.join(_places(parts), _PART_KEYS).select(
        *CHUNK_KEYS, "merged_as", _chunk_text().alias("piece")
    )


def _get_chunk_sources(bundles: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Deduplicate the source files. A JSON merge keeps only the last file for each stem."""
    files = null_safe_join(
        bundle_files.select(*FILE_KEYS, "file_name", decode_file_text().alias("text")),
        bundles.select("bundle_id", merge_method().alias("merged_as")),
        ["bundle_id"],
        "inner",
    )
    is_json = F.col("merged_as") == JSON_MERGE
    stem_key = F.when(is_json, file_stem("file_name"))
    file_no_key = F.when(~is_json, F.col("file_no"))
    return files.groupBy(
        "bundle_id", "merged_as", stem_key.alias("stem"), file_no_key.alias("own_no")
    ).agg(
        F.min("file_no").alias("file_no"),
        F.max_by("file_name", "file_no").alias("file_name"),
        F.max_by("text", "file_no").alias("text"),
        F.every(F.col("file_name").isNotNull() & F.col("text").isNotNull()).alias(
            "usable"
        ),
    )


def _places(parts: DataFrame) -> DataFrame:
    """Assign a `piece_no` to each part of a valid bundle, with its chunk count in `pieces`."""
    valid_bundles = (
        parts.groupBy("bundle_id")
        .agg(F.every("usable").alias("usable"), F.count("*").alias("pieces"))
        .filter("usable")
    )
    valid_parts = null_safe_join(
        parts.select(*_PART_KEYS), valid_bundles.drop("usable"), ["bundle_id"], "inner"
    )
    return add_row_number(valid_parts, ["bundle_id"], "part", "piece_no")


def _chunk_text() -> Column:
    merged_as = F.col("merged_as")
    chunk_no = F.col("piece_no")
    text = F.col("text")
    json_chunk = F.concat(
        F.when(chunk_no == 1, "{\n").when(F.col("part_no") == 0, ",\n").otherwise(""),
        "json",
        F.when(chunk_no == F.col("pieces"), "\n}").otherwise(""),
    )
    titled_block = format_titled_block(chunk_no, F.col("file_name"), text)
    return (
        F.when(merged_as == JSON_MERGE, json_chunk)
        .when(merged_as == CSV_MERGE, format_csv_block(chunk_no == 1, text))
        .otherwise(F.concat(F.when(chunk_no == 1, "").otherwise("\n"), titled_block))
    )
