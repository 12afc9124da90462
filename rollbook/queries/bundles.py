"""Queries that validate, merge and store bundles of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs import bundles as jobs
from rollbook.plans import bundles, csv_tables, merge_pieces, merges
from rollbook.sources.tables import read_table
from rollbook.storage import scratch_folder


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file's payload, returning its text or the reason decoding failed."""
    files_df = read_table(spark, data_dir, "bundle_files")
    return jobs.publish_decoded_files(files_df, scratch_folder(spark, "decoded"))


def validate_bundles(
    spark: SparkSession, data_dir: str, files_per_bundle: int = bundles.FILES_PER_BUNDLE
) -> DataFrame:
    """Return each bundle with its first validation error, if any."""
    validation_df = bundles.judge_bundles(
        *_read_bundle_tables(spark, data_dir), files_per_bundle
    )
    return validation_df.select("bundle_id", "file_count", "error", "bad_file_no")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upload form rule violations for each bundle."""
    return bundles.find_upload_violations(*_read_bundle_tables(spark, data_dir))


def concat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each bundle's files in order under numbered headings, for any file count."""
    return merges.concatenate_files(read_table(spark, data_dir, "bundle_files"))


def merge_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each CSV bundle's lines as raw text, keeping only the first header."""
    bundles_df, files_df = _read_bundle_tables(spark, data_dir, bundles.CSV_MERGE)
    return merges.merge_csv_lines(files_df, among=bundles_df)


def merge_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each JSON bundle into one object keyed by file stem, keeping invalid JSON as text."""
    bundles_df, files_df = _read_bundle_tables(spark, data_dir, bundles.JSON_MERGE)
    return merges.merge_json_documents(files_df, among=bundles_df)


def union_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the parsed records of each CSV bundle by column position."""
    return csv_tables.union_csv_records(
        bundles.filter_files_by_bundle(
            *_read_bundle_tables(spark, data_dir, bundles.CSV_MERGE)
        )
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files whose columns would be misaligned by a merge."""
    return csv_tables.detect_header_drift(
        bundles.filter_files_by_bundle(
            *_read_bundle_tables(spark, data_dir, bundles.CSV_MERGE)
        )
    )


def merge_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, merge and store each bundle by merge type, returning its result or error."""
    return jobs.publish_merged_bundles(
        *_read_bundle_tables(spark, data_dir), scratch_folder(spark, "merged")
    )


def merge_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bundles of any size into ordered text chunks with byte offsets."""
    return merge_pieces.merge_in_chunks(*_read_bundle_tables(spark, data_dir))


def write_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write merged bundles to named files and read them back; the latest bundle per path wins."""
    return jobs.publish_bundle_objects(
        *_read_bundle_tables(spark, data_dir), scratch_folder(spark, "objects")
    )


def upload_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload each merged bundle to its destination bucket and return the responses."""
    return jobs.upload_bundles(
        *_read_bundle_tables(spark, data_dir), scratch_folder(spark, "buckets")
    )


def bundle_store_history(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the store history over three runs: bundles submitted before, in and after `year`."""
    bundles_df, files_df = _read_bundle_tables(spark, data_dir)
    submitted_year = F.year("submitted_at")
    run_no = (
        F.when(submitted_year < year, 1).when(submitted_year == year, 2).otherwise(3)
    )
    store = jobs.ObjectStore(spark, scratch_folder(spark, "objects"))
    return jobs.build_store_history(
        store, [bundles_df.filter(run_no == n) for n in (1, 2, 3)], files_df
    )


def _read_bundle_tables(
    spark: SparkSession, data_dir: str, merge_type: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the bundles, optionally filtered by merge type, and all bundle files."""
    bundles_df = read_table(spark, data_dir, "bundles")
    filtered_df = (
        bundles_df.filter(F.col("merge_type") == merge_type)
        if merge_type
        else bundles_df
    )
    return filtered_df, read_table(spark, data_dir, "bundle_files")
