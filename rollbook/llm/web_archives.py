"""Write pages as WARC files, read them back, and index their captures.

The index is built with an external merge sort. Tasks read the archives and materialize locally
sorted *runs* of captures. Spark range-partitions the runs, and each task merges its run segments
with a loser tree. The sort key ends with the record's location, so even a single hot URL can span
many partitions. The index supports fetching captures by offset and resolving revisit payloads.

Every row becomes one record, including very long and duplicate rows. Null HTML becomes an empty
payload, a null or empty URL becomes `about:blank`, and whitespace in URLs is percent-encoded. A
page with a null ID can be a revisit but never the original that one refers to. Extra columns are
ignored, and empty input produces no archives and an empty index.
"""

import gzip
import posixpath
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook import storage
from rollbook.addresses import Address
from rollbook.llm.batches import BATCH_BYTES, in_small_batches, limit_arrow_batch_size
from rollbook.llm.loser_tree import merge_runs
from rollbook.llm.warc_records import iter_gzip_members, parse_capture, render_record
from rollbook.operators.joins import broadcast_if_small, null_safe_join
from rollbook.operators.ordering import add_prefix_sum
from rollbook.sinks.files import TaskOutput
from rollbook.sinks.publish import publish_table, publishing

MIN_REVISIT_BYTES = 100
CAPTURES_PER_RUN = 50_000
CAPTURES_PER_RANGE = 100_000
UNKNOWN_TIME = datetime(1970, 1, 1)

_INDEX_SORT_KEYS = ("url_key", "captured_at", "archive", "offset")
_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us"),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
    }
)


@in_small_batches
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Publish `pages` (page_id, url, html) as one archive per partition; return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID stores
    the payload and the others become revisit records. `captured_at` is a UTC timestamp and defaults
    to `UNKNOWN_TIME`.
    """
    spark = pages.sparkSession
    records_df = _add_record_metadata(
        pages, F.lit(None) if captured_at is None else captured_at
    )
    originals_df = (
        records_df.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.when(F.isnotnull("capture.page_id"), F.col("capture"))).alias(
                "original"
            ),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    with (
        storage.staged(originals_df) as staged_originals_df,
        publishing(spark, folder) as staging_dir,
        storage.temporary_folder(spark, staging_dir) as attempts_dir,
    ):
        output = TaskOutput(spark, staging_dir, attempts_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                with output.open(
                    f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
                ) as stream:
                    for batch in chain([first_batch], batches):
                        stream.write(b"".join(map(render_record, batch.to_pylist())))
                        yield pa.record_batch({"records": [len(batch)]})

        is_not_original = ~F.col("original.page_id").eqNullSafe(
            F.col("capture.page_id")
        )
        payload = F.when(F.isnull("original"), F.col("payload")).otherwise(F.lit(b""))
        write_counts_df = (
            null_safe_join(
                records_df, broadcast_if_small(staged_originals_df), ["digest"]
            )
            .withColumn("original", F.when(is_not_original, F.col("original")))
            .withColumn("payload", payload)
            .mapInArrow(write_partition, "records bigint")
        )
        return write_counts_df.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records, with any stored `payload`, from a folder's `*.warc.gz`.

    The read fails if a record is truncated or its payload does not match its digest.
    """
    schema = _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
    address = storage.address(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_bounded_batches(_iter_captures(batches, address), schema)

    return _list_archive_files(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(schema, True)
    )


def index_archives(
    spark: SparkSession,
    folder: str,
    location: str,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Build an index of the archives in `folder`, publish it to `location`, and return it.

    Each capture gets a zero-based `position`, ordered by URL key, capture time, archive and offset.
    A task holds one run of `run_captures` rows, or one range partition of about `range_captures`
    rows, in memory at a time.
    """
    with limit_arrow_batch_size(spark), storage.workspace(spark) as materialize:
        runs_df = materialize(_build_sorted_runs(spark, folder, run_captures))
        num_partitions = max(
            runs_df.count() // range_captures + 1, spark.sparkContext.defaultParallelism
        )
        schema = (
            from_arrow_schema(_CAPTURE_SCHEMA, True)
            .add("part", "integer")
            .add("line", "long")
        )
        merged_df = materialize(
            runs_df.repartitionByRange(num_partitions, *_INDEX_SORT_KEYS).mapInArrow(
                _merge_range, schema
            )
        )
        offsets_df = add_prefix_sum(
            merged_df.groupBy("part").count(), [], "part", "count", order_bits=20
        )
        with_offsets_df = merged_df.join(
            broadcast_if_small(materialize(offsets_df)), "part"
        )
        position = (F.col("preceding") + F.col("line")).alias("position")
        return publish_table(
            with_offsets_df.select(position, *_CAPTURE_SCHEMA.names), location
        )


def add_visit_numbers(index: DataFrame) -> DataFrame:
    """Add `visit` (the one-based capture number per URL) and `n_visits` (the URL's total)."""
    url_stats_df = index.groupBy("url_key").agg(
        F.min("position").alias("visit"), F.count("*").alias("n_visits")
    )
    visit_number = F.col("position") - F.col("visit") + 1
    return null_safe_join(index, url_stats_df, ["url_key"]).withColumn(
        "visit", visit_number
    )


def get_latest_captures(index: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each URL's latest capture, optionally at or before `as_of` (UTC if naive)."""
    if as_of is not None:
        as_of_utc = as_of.replace(tzinfo=None) - (as_of.utcoffset() or timedelta())
        index = index.where(
            F.col("captured_at") <= F.lit(str(as_of_utc)).cast("timestamp_ntz")
        )
    latest = F.max_by(F.struct("*"), "position").alias("capture")
    return index.groupBy("url_key").agg(latest).select("capture.*")


def fetch_payloads(captures_df: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Add the full `payload` to a subset of `index` rows, reading only the records they need.

    A revisit resolves to the payload of a response with the same digest, or null if the index has
    none. Each task reads a record once, and revisits of a heavily duplicated payload are spread
    across tasks to avoid skew.
    """
    is_response = F.col("record_type") == "response"
    record_location = F.struct("archive", "offset", "length")
    payload_locations_df = (
        index.where(is_response)
        .groupBy("payload_digest")
        .agg(F.min(record_location).alias("holder"))
    )
    schema = _CAPTURE_SCHEMA.insert(0, pa.field("position", pa.int64()))
    resolved_df = null_safe_join(
        captures_df.select(*schema.names), payload_locations_df, ["payload_digest"]
    )
    resolved_df = resolved_df.withColumn(
        "holder", F.when(is_response, record_location).otherwise(F.col("holder"))
    )
    schema = schema.append(pa.field("payload", pa.binary()))
    address = storage.address(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _iter_bounded_batches(_attach_payloads(rows, address), schema)

    sorted_df = resolved_df.repartitionByRange(
        "holder", "position"
    ).sortWithinPartitions("holder")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(schema, True))


def _add_record_metadata(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Derive each page's capture metadata, binary payload, digest and payload size.

    The record ID is a name-based UUID, so task retries write the same ID.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    timestamp = F.coalesce(
        captured_at.cast("timestamp_ntz").cast("string"), F.lit(str(UNKNOWN_TIME))
    )
    warc_date = F.concat(F.translate(timestamp, " ", "T"), F.lit("Z"))
    records_df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        warc_date.alias("date"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    capture = F.struct("page_id", "date", "url", uuid.alias("record_id"))
    payload_size = F.octet_length("payload").alias("payload_bytes")
    return records_df.select(
        capture.alias("capture"), "payload", "digest", payload_size
    )


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's `uri`, partitioned by file size, without reading file contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files_df.select(F.col("_metadata.file_path").alias("uri"))


def _iter_captures(
    batches: Iterator[pa.RecordBatch], folder: Address
) -> Iterator[dict]:
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        filesystem, path = Address(uri, folder.settings).open()
        archive = posixpath.basename(path)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            for offset, length, record in iter_gzip_members(file):
                if capture := parse_capture(record):
                    yield {
                        **capture,
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }


def _attach_payloads(captures: Iterator[dict], address: Address) -> Iterator[dict]:
    """Attach the payload at each capture's `holder` location. Input must be sorted by `holder`."""
    filesystem, folder = address.open()
    for archive, archive_rows in groupby(
        captures, lambda row: row["holder"] and row["holder"]["archive"]
    ):
        if archive is None:
            yield from ({**row, "payload": None} for row in archive_rows)
            continue
        with filesystem.open_input_file(posixpath.join(folder, archive)) as file:
            for record_location, record_rows in groupby(
                archive_rows, itemgetter("holder")
            ):
                gzip_member = file.read_at(
                    record_location["length"], record_location["offset"]
                )
                record = parse_capture(gzip.decompress(gzip_member)) or {}
                for row in record_rows:
                    if record.get("payload_digest") != row["payload_digest"]:
                        raise ValueError(f"the index does not describe {archive}")
                    yield {**row, "payload": record["payload"]}


def _iter_bounded_batches(
    captures: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for capture in captures:
        buffer.append(capture)
        buffered_bytes += capture["length"] + len(capture["payload"] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _build_sorted_runs(
    spark: SparkSession, folder: str, run_captures: int
) -> DataFrame:
    """Read captures into sorted runs, tagging each with its `run` ID and `rank` within the run."""
    files_df = _list_archive_files(spark, folder)
    address = storage.address(spark, folder)

    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            {**capture, "payload": None} for capture in _iter_captures(batches, address)
        )
        run_id = TaskContext.get().partitionId() << 32
        while sorted_run := sorted(
            islice(captures, run_captures), key=itemgetter(*_INDEX_SORT_KEYS)
        ):
            batch = pa.RecordBatch.from_pylist(sorted_run, _CAPTURE_SCHEMA)
            batch = batch.append_column(
                "run", pa.array(np.full(len(sorted_run), run_id))
            )
            yield batch.append_column("rank", pa.array(np.arange(len(sorted_run))))
            run_id += 1

    schema = (
        from_arrow_schema(_CAPTURE_SCHEMA, True).add("run", "long").add("rank", "long")
    )
    return files_df.mapInArrow(sort_into_runs, schema)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted run segments in this task's range partition."""
    if not (input_batches := list(batches)):
        return
    # A shuffle does not preserve row order, so first restore each segment by sorting on run and rank.
    segments = pa.Table.from_batches(input_batches).sort_by(
        [("run", "ascending"), ("rank", "ascending")]
    )
    keys = list(
        zip(
            *(segments[name].to_numpy().tolist() for name in _INDEX_SORT_KEYS),
            range(len(segments)),
        )
    )
    run_boundaries = [
        0,
        *(np.flatnonzero(np.diff(segments["run"].to_numpy())) + 1),
        len(segments),
    ]
    sort_indices = [
        key[-1]
        for key in merge_runs(
            [keys[start:end] for start, end in pairwise(run_boundaries)]
        )
    ]
    partition_ids = np.full(
        len(sort_indices), TaskContext.get().partitionId(), np.int32
    )
    merged = (
        segments.select(_CAPTURE_SCHEMA.names)
        .take(sort_indices)
        .append_column("part", pa.array(partition_ids))
    )
    yield from merged.append_column(
        "line", pa.array(np.arange(len(sort_indices)))
    ).to_batches(10_000)
