"""Jobs that process uploaded workbooks.

Each job decodes a workbook once, and an invalid workbook never fails the job. The input is the
`workbooks` table, which `sources.workbooks.read_workbook_folder` can build from a folder.
"""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.text import PLACEHOLDER
from rollbook.operators.columns import cast_columns, move_columns_to_front
from rollbook.operators.joins import broadcast_if_small, key_range_filter
from rollbook.operators.sheets import (
    select_columns_by_header,
    get_rejected_sheets,
    rename_exact,
    require_headers,
    explode_sheet_cells,
    summarize_sheets,
)
from rollbook.plans.intakes import with_request_tags
from rollbook.plans.uploads import (
    read_latest_sheets,
    validate_upload_requests,
    read_sheets_by_kind,
)
from rollbook.schemas import (
    CELL_TYPES,
    DIALECTS,
    INTAKE_KEYS,
    TypeMap,
    header_candidates,
)
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.publish import publish_with_rejects
from rollbook.sources.workbooks import read_sheets


def publish_cells(workbooks: DataFrame, output: str) -> DataFrame:
    """Publish every workbook cell to `<output>/cells`, rejecting unreadable workbooks."""
    with storage.staged(
        read_sheets(workbooks.select("workbook_id", "file_bytes"))
    ) as sheets:
        return _publish_with_rejected_sheets(
            explode_sheet_cells(sheets), sheets, output, "cells"
        )


def publish_renamed_cells(
    workbooks: DataFrame, kind: str, header_map: Mapping[str, str], output: str
) -> DataFrame:
    """Publish `<output>/renamed_cells`, rejecting workbooks whose renamed headers would collide."""
    with storage.staged(
        rename_exact(read_sheets_by_kind(workbooks, kind), header_map)
    ) as sheets:
        return _publish_with_rejected_sheets(
            explode_sheet_cells(sheets.drop("request_id")),
            sheets,
            output,
            "renamed_cells",
        )


def load_workbooks(
    workbooks: DataFrame,
    kind: str,
    headers: Mapping[str, str],
    output: str,
    types: TypeMap = CELL_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Publish workbooks of one kind to `<output>/<kind>` as a typed table, along with the rejects.

    `headers` maps each target column to its exact header. A workbook with a missing header is
    rejected if `strict`; otherwise text columns default to the placeholder and typed ones to null.
    """
    candidates = {column: [header] for column, header in headers.items()}
    defaults = {column: PLACEHOLDER for column in headers if column not in types}
    decoded = read_sheets_by_kind(workbooks, kind)
    if strict:
        decoded = require_headers(decoded, candidates.values())
    with storage.staged(decoded) as sheets:
        rows = cast_columns(
            select_columns_by_header(sheets.drop("request_id"), candidates, defaults),
            types,
        )
        return _publish_with_rejected_sheets(rows, sheets, output, kind)


def publish_request_checks(
    workbooks: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Publish each request's validation status and the rejects to `<output>/request_checks`."""
    validated = validate_upload_requests(read_latest_sheets(workbooks, with_rows=False))
    return publish_with_rejects(
        move_columns_to_front(
            with_request_tags(validated, requests, INTAKE_KEYS),
            ["request_id", *INTAKE_KEYS],
        ),
        lambda checks: checks.filter(F.col("status") != "ok"),
        posixpath.join(output, "request_checks"),
    )


class UnifiedApplicationsTable:
    """An incrementally loaded, typed table of applications workbooks across all dialects.

    A load commits its rows and then marks its workbooks as loaded. If it is interrupted between the
    two steps, the next load rereads those workbooks and replaces their rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.rows = KeyedTable(spark, posixpath.join(location, "rows"), ["workbook_id"])
        self.loaded = KeyedTable(
            spark, posixpath.join(location, "loaded"), ["workbook_id"]
        )

    def load(self, workbooks: DataFrame) -> None:
        """Ingest the applications workbooks that have not been loaded yet."""
        if not self.loaded.commits():
            self._add(workbooks)
            return
        ids = workbooks.filter(F.col("kind") == "applications").select("workbook_id")
        with storage.staged(
            ids.join(self.loaded.read(), "workbook_id", "anti")
        ) as new_ids:
            if not new_ids.isEmpty():
                pruned_workbooks = workbooks.filter(key_range_filter(new_ids))
                self._add(
                    pruned_workbooks.join(
                        broadcast_if_small(new_ids), "workbook_id", "semi"
                    )
                )

    def rejects(self) -> DataFrame:
        """Return the unreadable workbooks with their errors."""
        return self.loaded.read().filter(F.col("error").isNotNull()).drop("data_rows")

    def _add(self, workbooks: DataFrame) -> None:
        with storage.staged(read_sheets_by_kind(workbooks, "applications")) as sheets:
            cells = select_columns_by_header(
                sheets, header_candidates("applications", DIALECTS)
            )
            typed = cast_columns(cells, CELL_TYPES)
            self.rows.upsert(move_columns_to_front(typed, ["workbook_id", "row_no"]))
            self.loaded.upsert(summarize_sheets(sheets).drop("headers"))


def _publish_with_rejected_sheets(
    rows: DataFrame, sheets: DataFrame, output: str, name: str
) -> DataFrame:
    return publish_with_rejects(
        rows, get_rejected_sheets(sheets), posixpath.join(output, name)
    )
