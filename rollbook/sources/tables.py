"""Read the standard tables, stored as `<name>.parquet` in a single folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.partitioning import repartition_if_needed
from rollbook.schemas import KINDS, TABLE_SCHEMAS, Extracts
from rollbook.sources.extracts import Sources


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def read_extract_tables(spark: SparkSession, data_dir: str) -> Extracts:
    """Read the applications, agents and fees tables."""
    return Extracts(*(read_table(spark, data_dir, kind) for kind in KINDS))


def read_workbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the workbooks table, repartitioning if needed so that decoding uses all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, "workbooks"), "workbook_id"
    )


def extract_sources(data_dir: str) -> Sources:
    """Return the applications, agents and fees table paths as inputs for a report job."""
    return Sources(*(table_location(data_dir, kind) for kind in KINDS))
