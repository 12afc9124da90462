"""Operators that process many sheets at once, each with its own headers.

The input is the DataFrame returned by `sources.workbooks.read_sheets`. Each row holds a sheet's
headers and a chunk of its data rows, so headers are resolved once per chunk without a shuffle.
A data row may have fewer cells than there are headers. Workbook ID columns are passed through.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import header_key, is_blank, recode, strip

SHEET_COLUMNS = ("error", "headers", "data_rows", "first_row_no", "rows")


def summarize_sheets(sheets: DataFrame) -> DataFrame:
    """Return one row per workbook with its `error`, `headers` and `data_rows` count."""
    return sheets.filter(F.col("first_row_no") == 1).drop("first_row_no", "rows")


def filter_readable_sheets(sheets: DataFrame) -> DataFrame:
    """Return the sheets that have no error."""
    return sheets.filter(F.col("error").isNull())


def get_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return one row per rejected workbook with its error message."""
    rejected = summarize_sheets(sheets).filter(F.col("error").isNotNull())
    return rejected.select(*_get_id_columns(sheets), "error")


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Explode sheets into one row per cell: `row_no`, `column_no`, `header`, `value`."""
    id_columns = _get_id_columns(sheets)
    cells = _explode_data_rows(sheets, F.col("headers")).select(
        *id_columns,
        "row_no",
        "cells",
        F.posexplode_outer("headers").alias("index", "header"),
    )
    return cells.select(
        *id_columns,
        "row_no",
        (F.col("index") + 1).alias("column_no"),
        "header",
        F.get("cells", "index").alias("value"),
    )


def select_columns_by_header(
    sheets: DataFrame,
    candidates: Mapping[str, Sequence[str]],
    defaults: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Return one row per data row, with `row_no` and one raw column per key of `candidates`.

    Each column is read from its first candidate header with an exact match, resolved per workbook
    rather than per cell. If none matches, the column takes its value from `defaults`, or null.
    """
    positions = F.array(
        *(first_header_position(headers) for headers in candidates.values())
    )

    def get_cell_value(index: int, name: str) -> Column:
        position = F.get("places", index)
        value = F.try_element_at("cells", position)
        default = (defaults or {}).get(name)
        return value if default is None else F.nvl2(position, value, F.lit(default))

    return _explode_data_rows(sheets, positions.alias("places")).select(
        *_get_id_columns(sheets),
        "row_no",
        *(
            get_cell_value(index, name).alias(name)
            for index, name in enumerate(candidates)
        ),
    )


def first_header_position(candidates: Sequence[str]) -> Column:
    """Return the 1-based position of the first candidate found in `headers`, or null if none is."""
    positions = (
        F.nullifzero(F.array_position("headers", header)) for header in candidates
    )
    return F.coalesce(*positions).cast("int")


def find_missing_headers(required: Iterable[Sequence[str]]) -> Column:
    """Return the first header of each candidate list that has no match in `headers`."""
    return F.array_compact(
        F.array(
            *(
                F.when(first_header_position(headers).isNull(), headers[0])
                for headers in required
            )
        )
    )


def require_headers(sheets: DataFrame, required: Iterable[Sequence[str]]) -> DataFrame:
    """Reject workbooks missing a required column, each given as a list of candidate headers."""
    return _reject_sheets(sheets, "missing columns", find_missing_headers(required))


def rename_exact(sheets: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Strip headers and rename exact matches, rejecting workbooks left with duplicate headers."""
    renamed = sheets.withColumn(
        "headers", F.transform("headers", lambda header: recode(strip(header), renames))
    )
    duplicates = F.filter(
        "headers", lambda header, index: F.array_position("headers", header) <= index
    )
    return _reject_sheets(renamed, "clashing headers", F.array_distinct(duplicates))


def rename_keep_target(sheets: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Strip headers and rename exact matches, dropping a source column if its target exists."""

    def should_keep(column: Column) -> Column:
        target = recode(column["header"], renames)
        return (target == column["header"]) | ~F.array_contains(
            F.col("layout.header"), target
        )

    layout = F.transform(
        F.filter("layout", should_keep),
        lambda column: column.withField("header", recode(column["header"], renames)),
    )
    return _apply_layout(_with_layout(sheets).withColumn("layout", layout))


def rename_coalesce(sheets: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename headers by normalized match, coalescing source and target columns if both exist.

    Headers are matched on `header_key`; if several match, the rightmost is used. The entries of
    `renames` are applied in order, each to the result of the previous one. A merged column keeps
    the target's position, and its blank cells are filled from the source.
    """

    def merge_columns(
        layout: Column, target_header: Column, source: Column, target: Column
    ) -> Column:
        primary = F.coalesce(target, source)
        merged = target_header.withField(
            "sources", F.array_union(primary, F.coalesce(source, primary))
        )
        return F.array_compact(
            F.transform(
                layout,
                lambda column: F.when(column["sources"] == primary, merged).when(
                    ~column["sources"].eqNullSafe(source), column
                ),
            )
        )

    def apply_rename(layout: Column, entry: Column) -> Column:
        matches = F.array(
            _last_matching_sources(layout, entry[0]),
            _last_matching_sources(layout, entry[1]),
        )
        # Bind the matches via a single-element transform so they are not recomputed per column.
        return F.transform(
            F.array(matches),
            lambda pair: merge_columns(layout, entry[1], pair[0], pair[1]),
        )[0]

    entries = F.array(
        *(
            F.array(*(_header_struct(F.lit(h)) for h in entry))
            for entry in renames.items()
        )
    )
    layout = (
        F.aggregate(entries, F.col("layout"), apply_rename)
        if renames
        else F.col("layout")
    )
    return _apply_layout(_with_layout(sheets).withColumn("layout", layout))


def _get_id_columns(sheets: DataFrame) -> list[str]:
    return [name for name in sheets.columns if name not in SHEET_COLUMNS]


def _explode_data_rows(sheets: DataFrame, sheet_expr: Column) -> DataFrame:
    """Explode chunks into data rows (`row_no`, `cells`), evaluating `sheet_expr` once per chunk."""
    # An inner explode would make Spark infer a filter that computes `rows` a second time.
    return (
        filter_readable_sheets(sheets)
        .select(*_get_id_columns(sheets), "first_row_no", "rows", sheet_expr)
        .select("*", F.posexplode_outer("rows").alias("offset", "cells"))
        .filter(F.col("offset").isNotNull())
        .withColumn("row_no", F.col("first_row_no") + F.col("offset"))
    )


def _reject_sheets(sheets: DataFrame, reason: str, headers: Column) -> DataFrame:
    message = F.concat(F.lit(f"{reason}: "), F.array_join(headers, ", "))
    return sheets.withColumn(
        "error", F.coalesce("error", F.when(F.size(headers) > 0, message))
    )


def _header_struct(header: Column) -> Column:
    return F.struct(header.alias("header"), header_key(header).alias("key"))


def _with_layout(sheets: DataFrame) -> DataFrame:
    """Add `layout`: each output column's `header`, normalized `key` and input indices (`sources`)."""
    layout = F.transform(
        F.transform("headers", strip),
        lambda header, index: _header_struct(header).withField(
            "sources", F.array(index)
        ),
    )
    return sheets.withColumn("layout", layout)


def _last_matching_sources(layout: Column, header: Column) -> Column:
    """Return the `sources` of the last column with the same normalized key as `header`, or null."""
    matching = F.filter(layout, lambda column: column["key"] == header["key"])
    return F.try_element_at(matching, F.lit(-1))["sources"]


def _apply_layout(sheets: DataFrame) -> DataFrame:
    """Apply `layout`, taking each cell from its first non-blank source, or else its last source."""

    def coalesce_cells(cells: Column, sources: Column) -> Column:
        return F.aggregate(
            F.slice(sources, 2, F.size(sources)),
            F.get(cells, sources[0]),
            lambda acc, source: F.when(is_blank(acc), F.get(cells, source)).otherwise(
                acc
            ),
        )

    rows = F.transform(
        "rows",
        lambda cells: F.transform(
            "layout", lambda column: coalesce_cells(cells, column["sources"])
        ),
    )
    return sheets.withColumns({"headers": F.col("layout.header"), "rows": rows}).drop(
        "layout"
    )
