"""Export a table as XLSX workbooks.

Rows are rendered and compressed in parallel within their partitions. Only the compressed chunks,
bounded per workbook by the sheet row limit, are shuffled to the task that writes the file.
"""

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook import storage
from rollbook.operators.columns import quoted
from rollbook.operators.ordering import add_row_number
from rollbook.session import defaults
from rollbook.sinks.files import TaskOutput
from rollbook.sinks.xlsx import TEXT_TYPES, compress_rows, render_rows, workbook_writer
from rollbook.sinks.zip_pieces import ChunkMetadata, CompressedChunk
from rollbook.sources.xlsx import MAX_SHEET_ROWS

MAX_DATA_ROWS = MAX_SHEET_ROWS - 1
_ROWS_PER_RUN = 4_096
# Each chunk holds thousands of rows, so a record limit alone would not keep Arrow batches small.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
# Rendering rows to XML takes more than ten times their size in memory.
_RENDER_SLICE_BYTES = 1 << 20

# Per-chunk metrics and the aggregate functions that roll them up per file.
_MANIFEST_AGGREGATES = {
    "data_rows": F.sum,
    "first_row_id": F.min,
    "last_row_id": F.max,
    "filled_cells": F.sum,
    "cut_cells": F.sum,
}


def export_workbooks(
    table: DataFrame,
    folder: str,
    name: str,
    headers: Mapping[str, str],
    partition_cols: Sequence[str] = (),
    shard_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Export a materialized table in `row_id` order, with up to `shard_rows` rows per workbook.

    Each partition is written to `<column>=<value>/<name>.xlsx`, `<name>_00002.xlsx` and so on.
    Returns the manifest from `write_workbook_files`, keyed by `partition_cols` and `shard`.
    """
    partition_folders = [
        F.concat_ws("=", F.lit(column), F.url_encode(F.col(column).cast("string")))
        for column in partition_cols
    ]
    path_stem = F.concat_ws("/", *partition_folders, F.lit(name))
    keys = [*partition_cols, "shard"]
    sharded_df = assign_shards(
        add_row_number(table, partition_cols, "row_id", "line"),
        "line",
        path_stem,
        shard_rows,
    )
    if _has_sparse_ids(table):
        sharded_df = repartition_into_runs(sharded_df, keys)
    return write_workbook_files(sharded_df, folder, headers, keys)


def assign_shards(
    rows: DataFrame,
    row_number_col: str,
    path_stem: Column,
    shard_rows: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Derive `shard`, `row_no` within the shard, and `file` from the 1-based `row_number_col`."""
    if not 1 <= shard_rows <= MAX_DATA_ROWS:
        raise ValueError(f"a sheet holds from 1 to {MAX_DATA_ROWS} data rows")
    row_offset = F.col(row_number_col) - 1
    shard = (F.floor(row_offset / shard_rows) + 1).cast("int")
    suffix = F.when(shard > 1, F.format_string("_%05d", shard))
    file_path = F.concat_ws("", path_stem, suffix, F.lit(".xlsx"))
    return rows.withColumns(
        {"shard": shard, "row_no": row_offset % shard_rows + 1, "file": file_path}
    )


def repartition_into_runs(rows: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Repartition each file's rows into runs of consecutive `row_no` for better compression."""
    run_id = F.floor(F.col("row_no") / _ROWS_PER_RUN)
    return rows.repartition(*file_keys, run_id).sortWithinPartitions(
        *file_keys, "row_no"
    )


def write_workbook_files(
    rows: DataFrame, folder: str, headers: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Write each row at its 1-based `row_no` in the workbook `file`, a path relative to `folder`.

    Rows may be in any order, but only compress well in runs of consecutive `row_no`. `headers`
    maps the exported columns to their headers, and `keys` are columns that are constant within a
    file. Returns a manifest with one row per file: `keys`, `file`, `data_rows`, the `row_id` range
    (`first_row_id`, `last_row_id`), `filled_cells` and `cut_cells`.
    """
    spark = rows.sparkSession
    manifest_schema = rows.select(*keys, "file").schema
    for metric in _MANIFEST_AGGREGATES:
        manifest_schema = manifest_schema.add(metric, "long")
    chunk_fields = StructType.fromDDL(
        "row_no bigint, packed binary, size bigint, crc bigint"
    )
    cells = F.struct(*map(quoted, headers)).alias("cells")
    chunks_df = rows.select(*keys, "file", "row_id", "row_no", cells).mapInArrow(
        _compress_runs, StructType([*manifest_schema, *chunk_fields])
    )
    write_workbook = workbook_writer(list(headers.values()))

    with storage.temporary_folder(spark, folder) as attempts_folder, defaults(
        spark, _SMALL_BATCH_CONF
    ):
        output = TaskOutput(spark, folder, attempts_folder)
        metrics_df = _prepend_chunk_metadata(chunks_df).mapInArrow(
            lambda batches: _assemble_workbooks(
                batches, output, write_workbook, manifest_schema.names
            ),
            manifest_schema,
        )
        agg_exprs = (
            agg_func(metric).alias(metric)
            for metric, agg_func in _MANIFEST_AGGREGATES.items()
        )
        return storage.stage(metrics_df.groupBy(*keys, "file").agg(*agg_exprs))


def empty_workbook(headers: Mapping[str, str]) -> bytes:
    """Return a header-only workbook, used for reports with no rows."""
    stream = io.BytesIO()
    workbook_writer(list(headers.values()))(stream, [])
    return stream.getvalue()


def _has_sparse_ids(table: DataFrame) -> bool:
    """Return whether row numbering, which only colocates nearby IDs, would produce short runs."""
    run_count = F.approx_count_distinct(F.floor(F.col("row_id") / _ROWS_PER_RUN), 0.2)
    return table.agg(F.count("*") < (run_count - 1) * (_ROWS_PER_RUN // 16)).first()[0]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `_RENDER_SLICE_BYTES`, regardless of the session's Arrow batch size."""
    for batch in batches:
        text_columns = (
            column for column in batch["cells"].flatten() if column.type in TEXT_TYPES
        )
        text_lengths = (
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        )
        row_sizes = sum(
            text_lengths, np.full(len(batch), 8 * batch["cells"].type.num_fields)
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // _RENDER_SLICE_BYTES, prepend=-1)
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _compress_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Render and compress each run of consecutive rows in the same file into one chunk."""
    for batch in _slice_batches(batches):
        row_ids, row_numbers = (
            np.asarray(batch[name], np.int64) for name in ("row_id", "row_no")
        )
        rendered = render_rows(batch["cells"].flatten(), pa.array(row_numbers + 1))
        file_ends = pc.run_end_encode(batch["file"]).run_ends.to_numpy()
        ends = np.union1d(file_ends, np.flatnonzero(np.diff(row_numbers) != 1) + 1)
        starts = np.concatenate([[0], ends[:-1]])
        chunks = [
            compress_rows(rendered.xml[start:end]) for start, end in zip(starts, ends)
        ]
        file_keys = batch.drop_columns(["row_id", "row_no", "cells"]).take(starts)
        yield pa.record_batch(
            {
                **dict(zip(file_keys.schema.names, file_keys.columns)),
                "data_rows": ends - starts,
                "first_row_id": row_ids[starts],
                "last_row_id": row_ids[ends - 1],
                "filled_cells": np.add.reduceat(rendered.filled_cells, starts),
                "cut_cells": np.add.reduceat(rendered.cut_cells, starts),
                "row_no": row_numbers[starts],
                **dict(zip(CompressedChunk._fields, map(list, zip(*chunks)))),
            }
        )


def _prepend_chunk_metadata(chunks_df: DataFrame) -> DataFrame:
    """Emit each file's chunks in order twice: first as metadata only, then with `packed` bytes."""
    sized_df = chunks_df.withColumn("packed_size", F.octet_length("packed"))
    exploded_df = sized_df.withColumn(
        "packed", F.explode(F.array(F.lit(None), "packed"))
    )
    return exploded_df.repartition("file").sortWithinPartitions(
        "file", F.isnotnull("packed"), "row_no"
    )


def _assemble_workbooks(
    batches: Iterator[pa.RecordBatch],
    output: TaskOutput,
    write_workbook: Callable[..., None],
    manifest_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Write workbooks from `_prepend_chunk_metadata` output and yield `manifest_cols` per chunk."""
    manifest_batches = []

    def iter_chunks() -> Iterator[dict]:
        for batch in batches:
            manifest_batches.append(
                batch.select(manifest_cols).filter(batch["packed"].is_null())
            )
            yield from batch.select(
                ["file", "packed", *ChunkMetadata._fields]
            ).to_pylist()

    chunk_groups = groupby(
        iter_chunks(), lambda chunk: (chunk["file"], chunk["packed"] is None)
    )
    for (file_path, is_metadata), chunks in chunk_groups:
        if is_metadata:
            chunk_metadata = [
                ChunkMetadata(*map(chunk.get, ChunkMetadata._fields))
                for chunk in chunks
            ]
            continue
        with output.open(file_path) as stream:
            write_workbook(
                stream, chunk_metadata, (chunk["packed"] for chunk in chunks)
            )
        yield from manifest_batches
        manifest_batches.clear()
