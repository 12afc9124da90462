"""Parse a bundle's CSV files into a table. Bundles with an undecodable file are excluded.

A bundle's files are never collected into one task, so a bundle may be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    strip_byte_order_mark,
)
from rollbook.functions.text import strip, string_array_literal
from rollbook.operators.joins import null_safe_join
from rollbook.operators.ordering import add_prefix_sum
from rollbook.plans.bundles import FILE_KEYS, decode_file_text


def union_csv_records(bundle_files: DataFrame) -> DataFrame:
    """Union each bundle's data records by column position, using the bundle's first header.

    Records are numbered consecutively within a bundle. `fields` is truncated or padded to the
    length of `header`, and empty values become null.
    """
    files = storage.stage(_split_into_records(bundle_files))
    first_header = F.min_by(
        "header", F.when(F.col("header").isNotNull(), F.col("file_no"))
    )
    headers = (
        files.groupBy("bundle_id")
        .agg(F.every("decoded").alias("decoded"), first_header.alias("header"))
        .filter("decoded")
        .select("bundle_id", parse_csv_fields(F.col("header")).alias("header"))
    )
    non_empty_files = files.filter(F.col("record_count") > 0)
    record_counts = non_empty_files.select(*FILE_KEYS, "record_count")
    file_offsets = add_prefix_sum(
        record_counts, ["bundle_id"], "file_no", "record_count"
    )
    # Force a sort-merge join: the staged text compresses so well that Spark would broadcast it.
    records = (
        non_empty_files.select(*FILE_KEYS, "records")
        .hint("merge")
        .join(null_safe_join(file_offsets, headers, ["bundle_id"], "inner"), FILE_KEYS)
        .select(
            *FILE_KEYS,
            "header",
            "preceding",
            F.posexplode("records").alias("offset", "record"),
        )
    )
    padded_fields = F.concat(
        parse_csv_fields(F.col("record")), F.array_repeat(F.lit(""), F.size("header"))
    )
    fields = F.transform(
        F.slice(padded_fields, 1, F.size("header")),
        lambda value: F.when(value != "", value),
    )
    return records.select(
        "bundle_id",
        (F.col("preceding") + F.col("offset") + 1).alias("record_no"),
        "file_no",
        "header",
        fields.alias("fields"),
    )


def detect_header_drift(bundle_files: DataFrame) -> DataFrame:
    """Find files whose header line differs from that of the first file in their bundle.

    `drift` is 'first_empty' if the first file has no text, 'reordered' if only the order differs,
    else 'different'. The line is split at every comma, ignoring quoting, as in a line-based merge.
    """
    first_line = F.substring_index("text", "\n", 1)
    column_names = F.when(F.col("text") == "", string_array_literal([])).otherwise(
        F.transform(F.split(first_line, ","), strip)
    )
    file_headers = (
        bundle_files.select(
            *FILE_KEYS, strip(strip_byte_order_mark(decode_file_text())).alias("text")
        )
        .groupBy(*FILE_KEYS)
        .agg(F.first(column_names).alias("found_names"))
    )
    found = F.col("found_names")
    expected = F.col("expected_names")
    bundle_headers = file_headers.groupBy("bundle_id").agg(
        F.every(found.isNotNull()).alias("decoded"),
        F.min_by(found, "file_no").alias("expected_names"),
    )
    drift = (
        F.when(F.size(expected) == 0, "first_empty")
        .when(F.sort_array(expected) == F.sort_array(found), "reordered")
        .otherwise("different")
    )
    return (
        null_safe_join(
            file_headers, bundle_headers.filter("decoded"), ["bundle_id"], "inner"
        )
        .filter((F.size(found) > 0) & (found != expected))
        .select(*FILE_KEYS, drift.alias("drift"), expected, found)
    )


def _split_into_records(bundle_files: DataFrame) -> DataFrame:
    """Deduplicate files and split each into a raw `header` and `records`, with a `decoded` flag."""
    return (
        bundle_files.select(*FILE_KEYS, "payload")
        .distinct()
        .select(*FILE_KEYS, split_csv_records(decode_file_text()).alias("all_records"))
        .select(
            *FILE_KEYS,
            F.col("all_records").isNotNull().alias("decoded"),
            F.get("all_records", 0).alias("header"),
            F.filter("all_records", lambda _, index: index > 0).alias("records"),
        )
        .withColumn("record_count", F.array_size("records"))
    )
