"""Parallel reader for CSV files with line breaks inside quoted fields.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know
whether it is inside quotes. This module reads the files as lines of text, in two passes:

1. For both possible initial quote states, each split computes its final state and the number of
   records that start in it. Propagating these summaries through each file gives every split its
   actual initial state.
2. Each split joins its lines into numbered records. Only fragments of records that cross a
   boundary are shuffled, and Spark's CSV parser then parses the fields.

In a well-formed file, the quote state is the parity of the quotes seen so far. However, a quote
only opens a field at the start of that field, so a stray one, as in `5" disk`, does not corrupt the
rest of the file. Records end in LF, CRLF or CR, and empty lines are skipped.

Most exports have a single header and no quoted line breaks. One scan verifies this, after which
Spark's native reader reads them directly, producing the same rows without Python workers.
"""

import csv
import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rollbook import storage
from rollbook.operators.joins import broadcast_if_small
from rollbook.operators.ordering import add_sorted_prefix_sum
from rollbook.session import defaults
from rollbook.sources.splits import (
    SPLIT_KEYS,
    SPLIT_TOLERANCE,
    with_row_id,
    split_position_columns,
)

# RFC 4180 CSV, where an unquoted empty field is null and a quoted one is ''.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Each distinct header adds a branch to the query plan. More than this implies headerless files.
MAX_LAYOUTS = 1_000
# A record is assembled in a single task. A quoted field longer than this counts as unterminated.
MAX_OPEN_BYTES = 256 << 20
# Finding a quoted line break in a sample of this size avoids a full scan.
_SAMPLE_LINES = 10_000
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"[^,]*+|[^",][^,]*+|),)*+{_OPEN_QUOTED_FIELD}\z'
)
# The split key includes the length, so that changed split boundaries are detected.
_SPLIT_RANGE_COLUMNS = (*SPLIT_KEYS, "_length")


class CsvLayout(NamedTuple):
    """The `records` (row_id, text) of all part files that share the same `headers`."""

    headers: list[str]
    records: DataFrame

    def parse(self, schema: StructType, numbered: bool) -> DataFrame:
        """Parse the records with `schema`, adding a `row_id` in file order if `numbered`."""
        options = _read_options() | {"header": "false"}
        cells = F.from_csv("text", schema.toDDL(), options).alias("cells")
        order_columns = ["row_id"] if numbered else []
        return self.records.select(cells, "row_id").select("cells.*", *order_columns)


class SingleLineLayout(NamedTuple):
    """Part files at `location` that share the same `headers` and have one record per line."""

    headers: list[str]
    spark: SparkSession
    location: str

    def parse(self, schema: StructType, numbered: bool) -> DataFrame:
        """Like `CsvLayout.parse`. Filter pushdown and column pruning apply unless `numbered`."""
        scan = self.spark.read.options(**_read_options()).csv(self.location, schema)
        return with_row_id(scan, "csv") if numbered else scan


Layout = CsvLayout | SingleLineLayout


def read_csv_layouts(spark: SparkSession, location: str) -> list[Layout]:
    """Read a file or folder of part files into one layout per distinct header, in path order."""
    single_line_layout = detect_single_line_layout(spark, location)
    return (
        [single_line_layout]
        if single_line_layout
        else read_multiline_layouts(spark, location)
    )


def detect_single_line_layout(
    spark: SparkSession, location: str
) -> SingleLineLayout | None:
    """Return the files' shared layout if Spark's line-based reader can handle them, else None."""
    scan = spark.read.text(location)
    # That reader skips whitespace-only lines and infers partition columns from folders like `a=1`.
    ends_in_quotes = F.col("value").contains('"') & F.col("value").rlike(
        _ENDS_IN_QUOTES
    )
    is_blank = (F.ascii("value") <= 0x20) & ~F.col("value").rlike(r"[^\x00-\x20]")
    lines = scan.filter(F.col("value") != "").withColumns(split_position_columns())
    lines = lines.withColumn("is_plain", ~(ends_in_quotes | is_blank))
    is_first_split = F.col("_start") == 0
    if scan.columns != ["value"] or not (
        header_row := lines.filter(is_first_split).first()
    ):
        return None
    if not all(line.is_plain for line in lines.select("is_plain").take(_SAMPLE_LINES)):
        return None

    first_pos = F.min(F.when(is_first_split, F.col("_place")))
    header_pos = F.min(
        F.when(is_first_split & (F.col("value") == header_row.value), F.col("_place"))
    )
    is_plain = F.every("is_plain") & F.coalesce(first_pos == header_pos, F.lit(False))
    parts = lines.groupBy("_path").agg(is_plain.alias("is_plain"))
    if not parts.filter(~F.col("is_plain")).isEmpty():
        return None
    headers = _headers(header_row.value)
    # A name with a leading underscore could shadow an internal column used for row numbering.
    has_reserved_name = any(name.startswith("_") for name in headers)
    return None if has_reserved_name else SingleLineLayout(headers, spark, location)


def read_multiline_layouts(spark: SparkSession, location: str) -> list[CsvLayout]:
    """Assemble lines into records, then return one layout per distinct header."""
    records = read_records(spark, location)
    with storage.staged(
        records.groupBy("part").agg(F.min("row_id").alias("row_id"))
    ) as header_ids:
        header_rows = storage.stage(
            records.join(broadcast_if_small(header_ids), header_ids.columns, "semi")
        )

    def build_layout(line: str) -> CsvLayout:
        parts = header_rows.filter(F.col("text") == line).select(
            "part", F.col("row_id").alias("head")
        )
        part_records = records.join(broadcast_if_small(parts, SPLIT_TOLERANCE), "part")
        return CsvLayout(
            _headers(line), part_records.filter(F.col("row_id") > F.col("head"))
        )

    header_rows = header_rows.withColumn("text", F.make_valid_utf8("text"))
    lines = (
        header_rows.groupBy("text")
        .agg(F.min("part").alias("first"))
        .limit(MAX_LAYOUTS + 1)
        .toArrow()
    )
    if len(lines) > MAX_LAYOUTS:
        raise ValueError(
            f"the parts of {location} begin with over {MAX_LAYOUTS} different lines"
        )
    return [build_layout(line) for line in lines.sort_by("first")["text"].to_pylist()]


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read each record's `text`, with a `row_id` in file order and a numeric `part` file ID."""
    # Both passes must use the same splits, even if executors are added or removed in between.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with defaults(spark, split_conf), storage.workspace(spark) as materialize:
        lines = _read_lines(spark, location)
        splits = _check_record_size(
            materialize(
                _propagate_quote_state(
                    materialize(_summarize_splits(lines)), materialize
                )
            )
        )
        split_lookup = broadcast_if_small(splits, SPLIT_TOLERANCE)
        lines = lines.join(split_lookup, list(_SPLIT_RANGE_COLUMNS), "left").drop(
            "_path", "_length"
        )
        if split_lookup is splits:
            lines = lines.repartition("part", "_start").sortWithinPartitions("_place")
        schema = "part bigint, row_id bigint, _start bigint, piece_no int, text binary"
        fragments = lines.mapInArrow(_join_lines, schema)
        fragments = fragments.withColumn("text", F.col("text").cast("string"))
        is_empty_line = F.isnull("piece_no") & F.col("text").isin("\n", "\r\n", "\r")
        fragments = storage.stage(fragments.filter(~is_empty_line))

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("_start", "piece_no", "text"))
    )
    reassembled = (
        fragments.dropna()
        .groupBy("part", "row_id")
        .agg(F.array_join(sorted_fragments["text"], ""))
    )
    records = (
        fragments.filter(F.isnull("piece_no"))
        .select("part", "row_id", "text")
        .union(reassembled)
    )
    return records.withColumn("text", F.rtrim("text", F.lit("\r\n")))


def _read_options() -> dict[str, str]:
    return CSV_OPTIONS | {
        # Use a null token that matches no cell, so only unquoted empty fields are read as null.
        "nullValue": uuid.uuid4().hex,
        # The default is U+0000, which the parser would then drop from quoted cells.
        "charToEscapeQuoteEscaping": '"',
    }


def _headers(record: str) -> list[str]:
    return next(csv.reader(io.StringIO(record, newline="")))


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each `line` with its terminator and its final quote state for both initial states."""

    def ends_in_quotes(prefix: str) -> Column:
        has_open_quote = F.concat(F.lit(prefix), "line").rlike(_ENDS_IN_QUOTES)
        return F.when(F.col("line").contains('"'), has_open_quote).otherwise(
            bool(prefix)
        )

    terminated = F.concat("value", F.lit("\n"))
    is_cr_before_end = F.instr("value", "\r") < F.length("value")
    has_bare_cr = F.col("value").contains("\r") & is_cr_before_end
    lines = F.when(has_bare_cr, F.split(terminated, r"(?<=\r)(?!\n)")).otherwise(
        F.array(terminated)
    )
    return (
        spark.read.text(location, lineSep="\n")
        .select("_metadata", F.explode_outer(lines).alias("line"))
        .withColumns(
            split_position_columns() | {"_length": F.col("_metadata.file_block_length")}
        )
        .withColumns(
            {"from_outside": ends_in_quotes(""), "from_inside": ends_in_quotes('"')}
        )
        .withColumn("line", F.col("line").cast("binary"))
        .drop("_metadata")
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's final quote state and count of record starts for both initial states."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split_range, slices in _group_by_split(batches, _SPLIT_RANGE_COLUMNS):
            end_states, record_counts = [False, True], [0, 0]
            for batch in slices:
                for initial_state, in_quotes in enumerate(end_states):
                    quote_states = _compute_quote_states(batch, in_quotes)
                    end_states[initial_state] = bool(quote_states[-1])
                    record_counts[initial_state] += int(
                        np.count_nonzero(~quote_states[:-1])
                    )
            yield pa.record_batch(
                [[value] for value in (*split_range, *end_states, record_counts)],
                schema.names,
            )

    line_states = lines.select(*_SPLIT_RANGE_COLUMNS, "from_outside", "from_inside")
    schema = line_states.schema.toNullable().add("begun", ArrayType(LongType()))
    return line_states.mapInArrow(summarize_partition, schema)


def _propagate_quote_state(
    splits: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Resolve each split's initial quote state and its `preceding` and `begun` record counts."""
    file_window = Window.partitionBy("_path")
    preceding_window = file_window.orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    reset_state = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("flips")
    )
    parity = (
        F.coalesce(F.last(reset_state, True).over(preceding_window), F.lit(0))
        + F.col("flips")
    ) % 2
    splits = splits.withColumn(
        "flips", F.count_if(from_outside & ~from_inside).over(preceding_window)
    )
    splits = splits.withColumn("is_inside", parity == 1)
    record_count = F.col("begun")[F.col("is_inside").cast("int")]
    part = F.min("preceding").over(file_window)
    return add_sorted_prefix_sum(
        splits, [], SPLIT_KEYS, record_count, materialize
    ).select(
        *_SPLIT_RANGE_COLUMNS,
        "is_inside",
        "preceding",
        part.alias("part"),
        record_count.alias("begun"),
    )


def _check_record_size(splits: DataFrame) -> DataFrame:
    """Fail before shuffling any text if the splits one record fills exceed `MAX_OPEN_BYTES`."""
    continuation_splits = splits.filter(F.col("begun") == 0).groupBy(
        "_path", "preceding"
    )
    records = continuation_splits.agg(
        F.min("_start").alias("start"), F.sum("_length").alias("size")
    )
    if oversized := records.filter(F.col("size") > MAX_OPEN_BYTES).first():
        raise ValueError(
            f"a quote before byte {oversized.start} of {oversized['_path']} "
            f"is not closed within {MAX_OPEN_BYTES} bytes"
        )
    return splits.drop("begun")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines into records, emitting numbered fragments for any that span splits or batches."""
    for (part, start, in_quotes, next_row_id), slices in _group_by_split(
        batches, ["part", "_start", "is_inside", "preceding"]
    ):
        if part is None:
            raise OSError("the CSV files changed while they were being read")
        for fragment_no, lines in enumerate(slices):
            quote_states = _compute_quote_states(lines, in_quotes)
            offsets = np.concatenate(
                [[0], np.flatnonzero(~quote_states[1:-1]) + 1, [len(lines)]]
            )
            row_ids = next_row_id - 1 + np.cumsum(~quote_states[offsets[:-1]])
            is_complete = ~quote_states[offsets[:-1]] & ~quote_states[offsets[1:]]
            record_lines = pa.ListArray.from_arrays(
                offsets, lines["line"].cast(pa.binary())
            )
            yield pa.record_batch(
                {
                    "part": np.full(len(record_lines), part),
                    "row_id": row_ids,
                    "_start": np.full(len(record_lines), start),
                    "piece_no": pa.array(
                        np.full(len(record_lines), fragment_no, np.int32),
                        mask=is_complete,
                    ),
                    "text": pc.binary_join(record_lines, b""),
                }
            )
            in_quotes = quote_states[-1]
            next_row_id = row_ids[-1] + 1


def _compute_quote_states(lines: pa.RecordBatch, initial_state: bool) -> np.ndarray:
    """Return whether each line starts inside quotes, followed by the state after the last line.

    A line whose final state is the same for both initial states resets the state. Any other line
    preserves or toggles it.
    """
    from_outside, from_inside = (
        np.append(initial_state, lines[name].to_numpy(zero_copy_only=False))
        for name in ("from_outside", "from_inside")
    )
    flips = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(flips)) * (from_outside == from_inside)
    )
    return from_outside[last_reset] ^ ((flips - flips[last_reset]) % 2 == 1)


def _group_by_split(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `key`, whose first two columns must identify the split."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in key[:2])
        )
        return (batch[start:end] for start, end in pairwise([0, *run_ends.tolist()]))

    slices = (rows for batch in batches for rows in slice_by_split(batch))
    return groupby(slices, lambda rows: tuple(rows[name][0].as_py() for name in key))
