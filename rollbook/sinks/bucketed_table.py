"""Tables hash-bucketed by a join key, so that joins on that key avoid shuffling them.

Spark only reads bucketing information from a catalog, so the table metadata is stored next to the
data files, where any session can use it to register the table. Each published version has a unique
name, so a catalog entry never points to files with a different bucket spec.
"""

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollbook import storage
from rollbook.operators.columns import quoted
from rollbook.sinks.publish import publishing

_METADATA_FILE = "table.json"


def publish_bucketed(
    df: DataFrame, location: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Publish a table with one sorted file per bucket and read it back with `read_bucketed`."""
    spark = df.sparkSession
    table_name = f"rollbook_{uuid.uuid4().hex}"
    with publishing(spark, location) as staging_path:
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        try:
            writer.saveAsTable(
                table_name, "parquet", path=_data_path(spark, staging_path)
            )
        finally:
            # The table is external, so this drops the catalog entry but keeps the staged files.
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        schema_ddl = df.schema.toNullable().toDDL()
        metadata = {
            "name": table_name,
            "columns": schema_ddl,
            "key": quoted(bucket_key),
            "buckets": num_buckets,
        }
        storage.write_text(
            spark, posixpath.join(staging_path, _METADATA_FILE), json.dumps(metadata)
        )
    return read_bucketed(spark, location)


def read_bucketed(spark: SparkSession, location: str) -> DataFrame:
    """Register the bucketed table at `location` in the session catalog and return it."""
    if not storage.exists(spark, posixpath.join(location, _METADATA_FILE)):
        raise FileNotFoundError(f"there is no bucketed table at {location}")
    metadata = json.loads(
        storage.read_text(spark, posixpath.join(location, _METADATA_FILE))
    )
    data_path = _data_path(spark, location)
    # Include the path in the name so that a copied table does not resolve to the original.
    table_name = (
        f"rollbook_{uuid.uuid5(uuid.NAMESPACE_URL, data_path + metadata['name']).hex}"
    )
    escaped_path = data_path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({metadata['columns']}) USING parquet"
        f" CLUSTERED BY ({metadata['key']}) SORTED BY ({metadata['key']}) INTO {metadata['buckets']} BUCKETS"
        f" LOCATION '{escaped_path}'"
    )
    return spark.table(table_name)


def _data_path(spark: SparkSession, location: str) -> str:
    return storage.qualify_path(spark, posixpath.join(location, "rows"))
