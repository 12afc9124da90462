"""Decode XLSX workbooks into a single DataFrame in parallel, one file at a time per task."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rollbook import storage
from rollbook.operators.ordering import add_sorted_prefix_sum
from rollbook.operators.partitioning import repartition_if_needed
from rollbook.schemas import KINDS
from rollbook.sources.files import list_files, with_file_bytes
from rollbook.sources.xlsx import Sheet, UnreadableWorkbookError, open_first_sheet

CHUNK_CELLS = 20_000
_BATCH_CELLS = 200_000
_SHEET_FIELDS = pa.schema(
    {
        "error": pa.string(),
        "headers": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "first_row_no": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)


def read_sheets(workbooks: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode the first sheet of each row's `file_bytes`; other columns are passed through.

    A workbook produces one or more rows, each with its `headers`, its `data_rows` count, and a
    chunk of `rows` that starts at `first_row_no`. An unreadable workbook produces one row with an
    `error` and never fails the job. See `operators.sheets` for downstream transformations.
    If `with_rows` is false, workbooks are still fully validated, but their cell data is omitted.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("file_bytes")
            workbook_indices, chunks, cell_count = [], [], 0
            for workbook_index, content in enumerate(batch["file_bytes"]):
                for chunk in _iter_chunks(content.as_py(), with_rows):
                    workbook_indices.append(workbook_index)
                    chunks.append(chunk)
                    cell_count += sum(
                        len(row) + 1 for row in [chunk["headers"], *chunk["rows"]]
                    )
                    if cell_count >= _BATCH_CELLS:
                        yield _build_chunk_batch(
                            passthrough.take(workbook_indices), chunks
                        )
                        workbook_indices, chunks, cell_count = [], [], 0
            if chunks:
                yield _build_chunk_batch(passthrough.take(workbook_indices), chunks)

    schema = StructType(
        [*workbooks.drop("file_bytes").schema, *from_arrow_schema(_SHEET_FIELDS)]
    )
    return workbooks.mapInArrow(decode_partition, schema)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the XLSX files under a folder into the `workbooks` table schema.

    `workbook_id` is a hash of the file's path and modification time, so it is stable across runs
    and changes when the file is overwritten. An additional `arrival` column gives the upload
    order. For uploads stored as `<request id>/<kind>...`, such as `17/fees.xlsx` or
    `17/fees/resent.xlsx`, `request_id` and `kind` are parsed from the path; otherwise both are null.
    """
    upload_pattern = rf"\A(\d+)/({'|'.join(KINDS)})(?![a-z])"
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return with_file_bytes(
        repartition_if_needed(list_files(spark, folder, ".xlsx"), "path"), folder
    ).select(
        F.xxhash64("path", "modified_at").alias("workbook_id"),
        F.regexp_extract("path", upload_pattern, 1)
        .try_cast("bigint")
        .alias("request_id"),
        F.nullif(F.regexp_extract("path", upload_pattern, 2), F.lit("")).alias("kind"),
        F.col("path").alias("file_name"),
        "file_bytes",
        F.col("modified_at").alias("received_at"),
        F.timestamp_diff("MICROSECOND", epoch, "modified_at").alias("arrival"),
    )


def read_workbook_parts(spark: SparkSession, location: str) -> DataFrame:
    """Read a single XLSX file, or a folder of XLSX part files numbered in path order.

    The columns are `path`, `path_no` (1-based) and `file_bytes`.
    """
    if storage.is_folder(spark, location):
        with storage.workspace(spark) as materialize:
            paths = list_files(spark, location, ".xlsx", materialize)
            numbered_paths = add_sorted_prefix_sum(
                paths, [], ["path"], F.lit(1), materialize
            )
            numbered_paths = storage.stage(
                numbered_paths.withColumn("path_no", F.col("preceding") + 1)
            )
        folder = location
        manifest = repartition_if_needed(numbered_paths, "path")
    else:
        folder, name = posixpath.split(location)
        manifest = spark.createDataFrame(pa.table({"path": [name], "path_no": [1]}))
    return with_file_bytes(manifest.select("path", "path_no"), folder or ".")


def _iter_chunks(content: bytes | None, with_rows: bool) -> Iterator[dict]:
    """Yield a sheet's rows in one or more chunks of about `CHUNK_CELLS` cells."""
    try:
        sheet, error = open_first_sheet(content), None
    except UnreadableWorkbookError as exc:
        sheet, error = Sheet([], 0, iter(())), f"unreadable: {exc}"
    summary = {"error": error, "headers": sheet.headers, "data_rows": sheet.data_rows}
    # Every chunk repeats the headers, so very wide sheets get larger chunks.
    capacity = max(CHUNK_CELLS, 16 * len(sheet.headers))
    first_row_no, rows, cell_count = 1, [], 0
    for row in sheet.rows if with_rows else ():
        if cell_count >= capacity:
            yield {**summary, "first_row_no": first_row_no, "rows": rows}
            first_row_no = first_row_no + len(rows)
            rows = []
            cell_count = 0
        rows.append(row)
        cell_count += len(row) or 1
    yield {**summary, "first_row_no": first_row_no, "rows": rows}


def _build_chunk_batch(
    passthrough: pa.RecordBatch, chunks: list[dict]
) -> pa.RecordBatch:
    sheets = pa.RecordBatch.from_pylist(chunks, _SHEET_FIELDS)
    names = passthrough.schema.names + sheets.schema.names
    return pa.RecordBatch.from_arrays(passthrough.columns + sheets.columns, names)
