"""Validate each request's three uploaded workbooks and build its report.

Uploads are ordered by `arrival` if the table has that column, then by `workbook_id`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import null_to_zero
from rollbook.functions.text import string_array_literal
from rollbook.operators.columns import move_columns_to_front
from rollbook.operators.joins import (
    broadcast_collected,
    collect_if_small,
    null_safe_join,
)
from rollbook.operators.sheets import (
    find_missing_headers,
    first_header_position,
    select_columns_by_header,
    summarize_sheets,
)
from rollbook.plans.intakes import REQUEST_SCOPE, request_reports
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import (
    ESSENTIAL_CELLS,
    KINDS,
    Extracts,
    missing_column_defaults,
    header_candidates,
)
from rollbook.sources.workbooks import read_sheets

# In order of precedence: a request takes the first status that applies to any of its workbooks.
STATUSES = ("missing_workbook", "unreadable_workbook", "missing_column", "ok")
WORKBOOK_ID_COLUMNS = tuple(f"{kind}_workbook_id" for kind in KINDS)


def upload_order(workbooks: DataFrame) -> Column:
    """Return a sort key that orders workbooks from earliest to latest upload."""
    arrival = F.col("arrival" if "arrival" in workbooks.columns else "workbook_id")
    return F.struct(arrival.alias("arrival"), "workbook_id")


def read_sheets_by_kind(
    workbooks: DataFrame, kind: str, with_rows: bool = True
) -> DataFrame:
    """Read the sheets of all workbooks of one kind, including re-uploads."""
    filtered = workbooks.filter(F.col("kind") == kind)
    return read_sheets(
        filtered.select("workbook_id", "request_id", "file_bytes"), with_rows
    )


def read_latest_sheets(workbooks: DataFrame, with_rows: bool = True) -> DataFrame:
    """Read the sheet of the latest workbook for each request and kind.

    Files are decoded in the task that reads them, so their bytes are never shuffled. Superseded
    workbooks are not decoded, unless there are too many ids to broadcast. Workbooks of unknown
    kinds are not opened, but their request still appears in the output.
    """
    dedup_keys = ["request_id", "kind"]
    metadata = workbooks.select(
        *dedup_keys, "workbook_id", upload_order(workbooks).alias("order")
    )
    latest = metadata.groupBy(*dedup_keys).agg(F.max("order").alias("latest"))
    superseded = null_safe_join(metadata, latest, dedup_keys).filter(
        F.col("order") < F.col("latest")
    )
    superseded = superseded.select("workbook_id")
    content = F.when(F.col("kind").isin(*KINDS), F.col("file_bytes"))
    files = workbooks.select("workbook_id", *dedup_keys, content.alias("file_bytes"))
    if (collected_ids := collect_if_small(superseded)) is not None:
        latest_files = files.join(
            broadcast_collected(collected_ids, superseded), "workbook_id", "anti"
        )
        return read_sheets(latest_files, with_rows)
    return read_sheets(files, with_rows).join(
        storage.stage(superseded), "workbook_id", "anti"
    )


def validate_upload_requests(sheets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Validate the latest sheets, returning each request's `status` and `failed_kind`.

    `failed_kind` is the first workbook kind with the failing status. `extra_aggs` are additional
    aggregates over the request's workbooks.
    """
    status_ranks = (
        F.max(F.when(F.col("kind") == kind, _status_rank())).alias(kind)
        for kind in KINDS
    )
    ranked = (
        summarize_sheets(sheets).groupBy("request_id").agg(*status_ranks, *extra_aggs)
    )
    return ranked.withColumns(_status_columns(map(F.col, KINDS))).drop(*KINDS)


def validate_after_each_upload(sheets: DataFrame) -> DataFrame:
    """Validate as `validate_upload_requests` does, but after each upload in `order`.

    `WORKBOOK_ID_COLUMNS` identify the latest workbook of each kind at that point. Only a few narrow
    columns pass through the window over a request's uploads.
    """
    running_window = Window.partitionBy("request_id").orderBy("order")
    ranked = (
        summarize_sheets(sheets)
        .withColumn("grade", _status_rank())
        .drop("headers", "error")
    )
    latest_by_kind = {
        kind: F.last(
            F.when(F.col("kind") == kind, F.struct("workbook_id", "grade")), True
        )
        for kind in KINDS
    }
    id_columns = {
        name: F.col(f"{kind}.workbook_id")
        for name, kind in zip(WORKBOOK_ID_COLUMNS, KINDS)
    }
    return (
        ranked.withColumns(
            {
                kind: latest.over(running_window)
                for kind, latest in latest_by_kind.items()
            }
        )
        .withColumns(
            id_columns | _status_columns(F.col(f"{kind}.grade") for kind in KINDS)
        )
        .drop(*KINDS)
    )


def sheets_to_extracts(
    sheets: DataFrame,
    dialects: Iterable[str] = ("current",),
    fill_values: Mapping[str, str] | None = None,
) -> Extracts:
    """Convert the latest sheets to extracts whose `row_id` is unique within a request.

    `absent` lists the columns missing from each row's sheet. They take their value from
    `fill_values`, or null if not listed there. By default, text columns get the placeholder.
    """

    def build_extract(kind: str) -> DataFrame:
        candidates = header_candidates(kind, dialects)
        missing = (
            F.when(first_header_position(headers).isNull(), name)
            for name, headers in candidates.items()
        )
        kind_sheets = sheets.filter(F.col("kind") == kind).drop("workbook_id", "kind")
        kind_sheets = kind_sheets.withColumn(
            "absent", F.array_compact(F.array(*missing))
        )
        defaults = missing_column_defaults(kind) if fill_values is None else fill_values
        return select_columns_by_header(
            kind_sheets, candidates, defaults
        ).withColumnRenamed("row_no", "row_id")

    return Extracts(*map(build_extract, KINDS))


def filter_sheets_by_requests(requests: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the sheets that belong to `requests`."""
    return null_safe_join(sheets, requests.select("request_id"), REQUEST_SCOPE, "semi")


def build_uploaded_reports(
    sheets: DataFrame,
    statuses: DataFrame,
    requests: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the tagged current report for each 'ok' request, keyed by its sheet's `row_no`."""
    extracts = sheets_to_extracts(
        filter_sheets_by_requests(statuses.filter(F.col("status") == "ok"), sheets)
    )
    reports = request_reports(extracts, requests, rules).withColumnRenamed(
        "row_id", "row_no"
    )
    return move_columns_to_front(reports, ["request_id", "row_no"])


def _status_rank() -> Column:
    """Return the index in `STATUSES` of a single workbook's validation status."""
    rank = F.when(F.col("error").isNotNull(), STATUSES.index("unreadable_workbook"))
    for kind in KINDS:
        required_headers = [
            header_candidates(kind)[name] for name in ESSENTIAL_CELLS[kind]
        ]
        is_incomplete = (F.col("kind") == kind) & (
            F.size(find_missing_headers(required_headers)) > 0
        )
        rank = rank.when(is_incomplete, STATUSES.index("missing_column"))
    return rank.otherwise(STATUSES.index("ok"))


def _status_columns(status_ranks: Iterable[Column]) -> dict[str, Column]:
    """Derive `status` and `failed_kind` from each kind's status rank (null if it has no workbook)."""
    worst = F.least(
        *(
            F.struct(null_to_zero(rank).alias("grade"), F.lit(kind_index).alias("kind"))
            for kind_index, rank in enumerate(status_ranks)
        )
    )
    status = string_array_literal(STATUSES)[worst["grade"]]
    failed_kind = F.when(status != "ok", string_array_literal(KINDS)[worst["kind"]])
    return {"status": status, "failed_kind": failed_kind}
