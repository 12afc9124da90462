"""Merge each bundle's files into one text.

The merged text is a single value, so a bundle's files must be collected in one task, and Spark
limits a value to 2 GB. `plans.merge_pieces` produces the same text for bundles of any size. When
`among` is given, only those bundles are decoded and merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json_text import with_json_object
from rollbook.functions.payloads import byte_size, file_stem
from rollbook.functions.text import strip
from rollbook.plans.bundles import (
    CONCATENATE,
    CSV_MERGE,
    JSON_MERGE,
    decode_file_text,
    filter_files_by_bundle,
    merge_method,
    target_location,
)


def format_titled_block(position: Column, file_name: Column, text: Column) -> Column:
    """Prefix a file's text with its numbered title line for concatenation."""
    return F.concat(
        F.format_string("=== FILE %d: %s ===\n", position, file_name), text, F.lit("\n")
    )


def format_csv_block(is_first: Column, text: Column) -> Column:
    """Format a file for a CSV merge, dropping its header line unless it is the first file.

    Fields are not parsed and headers are not compared.
    """
    return F.when(is_first, strip(text)).otherwise(
        F.regexp_replace(strip(text), r"\A[^\n]*+", "")
    )


def concatenate_files(
    bundle_files: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Concatenate each bundle's files under numbered titles.

    Bundles with an unnamed or undecodable file are excluded.
    """
    file_count = F.size("files").cast("bigint")
    return (
        _get_complete_bundles(bundle_files, among, named=True)
        .select(
            "bundle_id",
            file_count.alias("file_count"),
            _concatenated_text().alias("content"),
        )
        .withColumn("file_size", byte_size("content"))
    )


def merge_csv_lines(
    bundle_files: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Merge each bundle's CSV lines under the first file's header.

    Bundles with an undecodable file are excluded.
    """
    newline_count = byte_size("content") - F.octet_length(
        F.replace("content", F.lit("\n"))
    )
    return (
        _get_complete_bundles(bundle_files, among, named=False)
        .select("bundle_id", _merged_csv_text().alias("content"))
        .withColumn("line_count", newline_count + 1)
    )


def merge_json_documents(
    bundle_files: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Merge each bundle's files into one JSON object keyed by file stem.

    Bundles with an unnamed or undecodable file are excluded.
    """
    bundles = _get_complete_bundles(bundle_files, among, named=True)
    return _with_merged_json(bundles, F.col("files")).withColumnRenamed(
        "json", "content"
    )


def merge_valid_bundles(
    validated_bundles: DataFrame, bundle_files: DataFrame
) -> DataFrame:
    """Add `merged_as`, `location`, `content` and `file_size` to the result of `judge_bundles`.

    These columns are null for rejected bundles. JSON that exceeds the size limit for one value
    after indentation gets the error 'too_large'.
    """
    is_valid = F.col("error").isNull()
    merged_as = F.col("merged_as")
    collected_files = _collect_bundle_files(
        filter_files_by_bundle(validated_bundles.filter(is_valid), bundle_files)
    )
    text_content = F.when(merged_as == CONCATENATE, _concatenated_text())
    bundles = (
        validated_bundles.join(collected_files, "bundle_id", "left")
        .withColumn("merged_as", F.when(is_valid, merge_method()))
        .withColumn(
            "content", text_content.when(merged_as == CSV_MERGE, _merged_csv_text())
        )
    )
    return (
        _with_merged_json(bundles, F.when(merged_as == JSON_MERGE, F.col("files")))
        .withColumn("content", F.coalesce("content", "json"))
        .withColumn(
            "error", F.coalesce("error", F.when(F.isnull("content"), "too_large"))
        )
        .withColumns(
            {
                "merged_as": F.when(is_valid, merged_as),
                "location": F.when(is_valid, target_location()),
                "file_size": byte_size("content"),
            }
        )
        .drop("json")
    )


def _get_complete_bundles(
    bundle_files: DataFrame, among: DataFrame | None, named: bool
) -> DataFrame:
    """Collect the bundles whose files are all decodable and, if `named` is set, all have names."""

    def is_valid_file(file: Column) -> Column:
        return file["text"].isNotNull() & (
            file["file_name"].isNotNull() | F.lit(not named)
        )

    selected_files = (
        bundle_files if among is None else filter_files_by_bundle(among, bundle_files)
    )
    return _collect_bundle_files(selected_files).filter(
        F.forall("files", is_valid_file)
    )


def _collect_bundle_files(bundle_files: DataFrame) -> DataFrame:
    """Collect each bundle's `files` in order, deduplicating redeliveries before the shuffle."""
    file = F.struct("file_no", "file_name", decode_file_text().alias("text"))
    return bundle_files.groupBy("bundle_id").agg(
        F.sort_array(F.collect_set(file)).alias("files")
    )


def _concatenated_text() -> Column:
    blocks = F.transform(
        "files",
        lambda file, index: format_titled_block(
            index + 1, file["file_name"], file["text"]
        ),
    )
    return F.array_join(blocks, "\n")


def _merged_csv_text() -> Column:
    blocks = F.transform(
        "files", lambda file, index: format_csv_block(index == 0, file["text"])
    )
    return F.array_join(blocks, "")


def _with_merged_json(bundles: DataFrame, files: Column) -> DataFrame:
    """Replace each bundle's collected files with a `json` object built from `files`."""
    member_columns = {
        "stems": F.transform(files["file_name"], file_stem),
        "texts": files["text"],
    }
    return with_json_object(
        bundles.withColumns(member_columns).drop("files"), *member_columns
    )
