"""Read a report's three inputs from workbooks, CSV, JSON Lines, Parquet or ORC.

Regardless of format, an extract is returned as raw text cells with the standard column names.
Columns missing from the input are not added, so each report can apply its own rule to them. An
input may be a folder of part files, which are concatenated in path order. Their schemas are
merged, and columns missing from a part are filled with nulls.
"""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook import storage
from rollbook.operators.columns import (
    get_present_columns,
    quoted,
    rename_columns,
    require_columns,
)
from rollbook.operators.sheets import (
    select_columns_by_header,
    get_rejected_sheets,
    require_headers,
    summarize_sheets,
)
from rollbook.schemas import (
    ESSENTIAL_CELLS,
    KINDS,
    TABLE_SCHEMAS,
    Extracts,
    header_candidates,
)
from rollbook.sources.csv_files import Layout, read_csv_layouts
from rollbook.sources.splits import with_row_id
from rollbook.sources.workbooks import read_sheets, read_workbook_parts
from rollbook.sources.xlsx import MAX_SHEET_ROWS

_HEADER_SEPARATOR = ": "
_FORMAT_BY_EXTENSION = {
    ".xlsx": "xlsx",
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".orc": "orc",
}


class Source(NamedTuple):
    """A file or folder, and its format: 'xlsx', 'csv', 'json', 'parquet' or 'orc'."""

    location: str
    format: str

    @classmethod
    def of(cls, source: "Source | str") -> "Source":
        """Coerce to a `Source`, inferring a path's format from its extension (default: Parquet)."""
        if not isinstance(source, str):
            return source
        extension = posixpath.splitext(source.rstrip("/"))[1].lower()
        return cls(source, _FORMAT_BY_EXTENSION.get(extension, "parquet"))


class Sources(NamedTuple):
    """Locations of the three inputs."""

    applications: Source | str
    agents: Source | str
    fees: Source | str


def read_extracts(
    spark: SparkSession,
    sources: Sources,
    dialects: Sequence[str] = ("current",),
    required: Mapping[str, Iterable[str]] = ESSENTIAL_CELLS,
) -> Extracts:
    """Read the three inputs, raising an error that names any missing `required` column and its input.

    `dialects` selects which applications headers to accept; tables may also use the standard names.
    If an input has no `row_id` column, its rows are numbered in file order.
    """
    return Extracts(
        *(
            read_extract(spark, source, kind, dialects, required[kind])
            for kind, source in zip(KINDS, sources)
        )
    )


def read_extract(
    spark: SparkSession,
    source: Source | str,
    kind: str,
    dialects: Sequence[str] = ("current",),
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read a single input (see `read_extracts`). `required` defaults to its essential columns."""
    source = Source.of(source)
    declared_schema = TABLE_SCHEMAS[kind]
    required = list(ESSENTIAL_CELLS[kind] if required is None else required)
    if not storage.exists(spark, source.location):
        raise FileNotFoundError(f"the {kind} input {source.location} does not exist")
    candidates = header_candidates(kind, dialects)
    if source.format == "xlsx":
        return _read_workbooks(spark, source.location, kind, candidates, required)
    if source.format == "csv":
        layouts = read_csv_layouts(spark, source.location)
        scans = [_parse_csv(layout, declared_schema) for layout in layouts] or [
            spark.range(0).select()
        ]
    else:
        if source.format == "json":
            scan = _scan_json(spark, source.location, declared_schema, candidates)
        else:
            scan = _scan_columnar(spark, source, declared_schema)
        needs_row_id = _needs_row_id(scan.schema, declared_schema)
        scans = [with_row_id(scan, source.format) if needs_row_id else scan]
    parts = (_standardize_column_names(scan, candidates) for scan in scans)
    extract = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    require_columns(extract, required, kind)
    return extract


def original_header(column: str) -> str:
    """Return the source header of a non-standard column."""
    return column.partition(_HEADER_SEPARATOR)[2] or column


def _scan_columnar(
    spark: SparkSession, source: Source, declared_schema: StructType
) -> DataFrame:
    """Read Parquet or ORC, merging the columns of all file footers and applying declared types."""
    reader = spark.read.format(source.format)
    source_schema = reader.load(source.location, mergeSchema=True).schema
    return reader.schema(_apply_declared_types(source_schema, declared_schema)).load(
        source.location
    )


def _parse_csv(layout: Layout, declared_schema: StructType) -> DataFrame:
    lower_headers = [header.lower() for header in layout.headers]
    names = (
        (
            header
            if header and lower_headers.index(header.lower()) == index
            else _positional_column_name(index, header)
        )
        for index, header in enumerate(layout.headers)
    )
    schema = _apply_declared_types(
        [StructField(name, StringType()) for name in names], declared_schema
    )
    return layout.parse(schema, numbered=_needs_row_id(schema, declared_schema))


def _apply_declared_types(
    fields: Iterable[StructField], declared_schema: StructType
) -> StructType:
    return StructType(
        [
            declared_schema[f.name] if f.name in declared_schema.names else f
            for f in fields
        ]
    )


def _needs_row_id(source_schema: StructType, declared_schema: StructType) -> bool:
    return "row_id" in declared_schema.names and "row_id" not in source_schema.names


def _standardize_column_names(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename columns to their standard names, coalescing aliases used by different part files."""
    matches = {
        column: get_present_columns(df, [column, *headers])
        for column, headers in candidates.items()
    }
    alias_groups = [names for names in matches.values() if len(names) > 1]
    merged = df.withColumns(
        {names[0]: F.coalesce(*map(quoted, names)) for names in alias_groups}
    )
    merged = merged.drop(*(name for names in alias_groups for name in names[1:]))
    return rename_columns(
        merged, {names[0]: column for column, names in matches.items() if names}
    )


def _positional_column_name(index: int, header: str) -> str:
    return f"column {index + 1}{_HEADER_SEPARATOR}{header}"


def _scan_json(
    spark: SparkSession,
    location: str,
    declared_schema: StructType,
    candidates: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Read JSON Lines. Missing keys become null; a column is omitted if no record has its key."""
    names = [
        *declared_schema.names,
        *(header for aliases in candidates.values() for header in aliases),
    ]
    keys = spark.read.text(location).select(F.json_object_keys("value").alias("keys"))
    key_presence = keys.agg(
        *(F.some(F.array_contains("keys", name)) for name in names)
    ).first()
    fields = [
        StructField(name, StringType())
        for name, found in zip(names, key_presence)
        if found
    ]
    schema = (
        declared_schema
        if key_presence[0] is None
        else _apply_declared_types(fields, declared_schema)
    )
    return spark.read.schema(schema).option("mode", "FAILFAST").json(location)


def _read_workbooks(
    spark: SparkSession,
    location: str,
    kind: str,
    candidates: Mapping[str, Sequence[str]],
    required: list[str],
) -> DataFrame:
    """Read an XLSX input, resolving headers per workbook and preserving unrecognized headers."""
    sheets = storage.stage(read_sheets(read_workbook_parts(spark, location)))
    validated = require_headers(sheets, [candidates[column] for column in required])
    if rejected := get_rejected_sheets(validated).first():
        raise ValueError(
            f"the {kind} workbook {rejected.path} cannot be used: {rejected.error}"
        )

    if sheets.isEmpty():
        raise FileNotFoundError(f"the {kind} input {location} holds no workbook")
    headers = (
        summarize_sheets(sheets)
        .select("path_no", F.posexplode("headers").alias("place", "header"))
        .groupBy("header")
        .agg(F.min(F.struct("path_no", "place")).alias("first"))
        .select("header", "first.*")
        .toArrow()
        .sort_by([("path_no", "ascending"), ("place", "ascending")])
    )
    column_by_header = {
        header: column for column, aliases in candidates.items() for header in aliases
    }
    columns = {}
    for index, header in enumerate(headers["header"].to_pylist()):
        name = column_by_header.get(header, _positional_column_name(index, header))
        columns[name] = candidates.get(name, [header])
    row_id = (F.col("path_no") - 1) * MAX_SHEET_ROWS + F.col("row_no")
    return select_columns_by_header(sheets, columns).select(
        row_id.alias("row_id"), *map(quoted, columns)
    )
