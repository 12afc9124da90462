"""Decoding and validation of file bundles.

A file may be delivered more than once; rows with the same `bundle_id` and `file_no` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import null_to_zero
from rollbook.functions.payloads import byte_size, payload_bytes, decode_utf8
from rollbook.functions.text import is_non_empty, strip
from rollbook.operators.joins import null_safe_join

FILE_KEYS = ["bundle_id", "file_no"]
FILES_PER_BUNDLE = 3
CONCATENATE, CSV_MERGE, JSON_MERGE = MERGE_TYPES = (
    "concatenate",
    "csv_merge",
    "json_merge",
)

# Defaults for the merged file when the caller provides no object key or output filename.
DEFAULT_FOLDER = "merged_files/"
DEFAULT_FILE_NAME = "merged_file.txt"
LOCATION_SCHEME = "s3://"


def decode_file_text() -> Column:
    """Decode a file's payload as UTF-8 text, returning null if decoding fails."""
    return decode_utf8(payload_bytes("payload"))


def decode_files(bundle_files: DataFrame) -> DataFrame:
    """Deduplicate and decode files into `content` and `byte_size`; `status` reports any failure."""
    status = (
        F.when(F.col("missing"), "missing")
        .when(F.col("bytes").isNull(), "bad_base64")
        .when(F.col("content").isNull(), "bad_utf8")
        .otherwise("ok")
    )
    return (
        bundle_files.select(*FILE_KEYS, "file_name", "payload")
        .distinct()
        .withColumns(
            {"missing": F.col("payload").isNull(), "bytes": payload_bytes("payload")}
        )
        .withColumn("content", decode_utf8(F.col("bytes")))
        .select(
            *FILE_KEYS,
            "file_name",
            status.alias("status"),
            "content",
            byte_size("content").alias("byte_size"),
        )
    )


def filter_files_by_bundle(bundles: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Return the files that belong to `bundles`."""
    return null_safe_join(
        bundle_files, bundles.select("bundle_id"), ["bundle_id"], "semi"
    )


def judge_bundles(
    bundles: DataFrame,
    bundle_files: DataFrame,
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Validate each bundle, adding its `file_count`, first validation `error` and `bad_file_no`.

    Payloads are validated map-side, so only the results are shuffled.
    """
    is_invalid = F.col("file_name").isNull() | decode_file_text().isNull()
    file_stats = bundle_files.groupBy("bundle_id").agg(
        F.count_distinct("file_no").alias("file_count"),
        F.min(F.when(is_invalid, F.col("file_no"))).alias("bad_file_no"),
    )
    error = (
        F.when(F.col("file_count") != files_per_bundle, "file_count")
        .when(~is_non_empty("destination"), "no_destination")
        .when(F.col("bad_file_no").isNotNull(), "bad_file")
    )
    return (
        bundles.join(file_stats, "bundle_id", "left")
        .withColumn("file_count", null_to_zero("file_count"))
        .withColumn("error", error)
        .withColumn(
            "bad_file_no", F.when(F.col("error") == "bad_file", F.col("bad_file_no"))
        )
    )


def merge_method() -> Column:
    """Return the bundle's merge type, defaulting to concatenation unless it exactly matches a known type."""
    merge_type = F.col("merge_type")
    return F.when(merge_type.isin(*MERGE_TYPES), merge_type).otherwise(CONCATENATE)


def target_location() -> Column:
    """Return the destination URI of the bundle's merged file."""
    default_key = F.concat(
        F.lit(DEFAULT_FOLDER), F.coalesce("output_filename", F.lit(DEFAULT_FILE_NAME))
    )
    key = F.coalesce("object_key", default_key)
    return F.concat(F.lit(LOCATION_SCHEME), "destination", F.lit("/"), key)


def find_upload_violations(
    bundles: DataFrame,
    bundle_files: DataFrame,
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Return one row per bundle and violated upload form `rule`, with the violation count in `faults`.

    The form is stricter than the merge about names and types, but does not decode payloads.
    """
    file_stats = (
        bundle_files.select(
            *FILE_KEYS,
            (~is_non_empty(strip("file_name"))).alias("unnamed"),
            F.col("payload").isNull().alias("missing"),
        )
        .distinct()
        .groupBy("bundle_id")
        .agg(
            F.count("*").alias("files"),
            F.count_if("unnamed").alias("unnamed"),
            F.count_if("missing").alias("missing"),
        )
    )
    violations = {
        "file_count": null_to_zero("files") != files_per_bundle,
        "file_name": F.col("unnamed"),
        "file_content": F.col("missing"),
        "merge_type": F.col("merge_type").isNull()
        | ~F.col("merge_type").isin(*MERGE_TYPES),
        "output_filename": ~is_non_empty(strip("output_filename")),
    }
    return (
        bundles.join(file_stats, "bundle_id", "left")
        .select(
            "bundle_id",
            *(count.cast("bigint").alias(rule) for rule, count in violations.items()),
        )
        .unpivot("bundle_id", None, "rule", "faults")
        .filter(F.col("faults") > 0)
    )
