"""Incremental jobs that build reports from uploaded workbooks, processing all requests together.

Each workbook is decoded once, and an invalid request never fails the others. Report files are
renamed into place one at a time, then the tables that list them are updated. To recover from an
interrupted run, rerun it with the same uploads.
"""

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.concurrency import run_concurrently
from rollbook.jobs.reports import REPORT_NAME
from rollbook.operators.columns import fill_null_amounts, move_columns_to_front
from rollbook.operators.joins import (
    broadcast_collected,
    collect_if_small,
    null_safe_join,
)
from rollbook.plans import audits
from rollbook.plans.intakes import (
    REQUEST_SCOPE,
    compute_report_metrics,
    with_request_tags,
)
from rollbook.plans.layouts import (
    LAYOUTS,
    ReportLayout,
    assign_layouts,
    resolve_export_headers,
)
from rollbook.plans.uploads import (
    WORKBOOK_ID_COLUMNS,
    read_latest_sheets,
    validate_after_each_upload,
    sheets_to_extracts,
    filter_sheets_by_requests,
    upload_order,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import INTAKE_KEYS, KINDS, TAG_COLUMNS
from rollbook.sinks.files import write_files
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.sinks.workbooks import (
    empty_workbook,
    repartition_into_runs,
    assign_shards,
    write_workbook_files,
)
from rollbook.sources.workbooks import read_sheets

_ROW_KEY = ["request_id", "row_no"]


class UploadedReports:
    """The latest report of each request, as `<location>/<request id>/final_enrolment_report.xlsx`.

    Beside them lie each report's path, layout and tags (`manifest`), the failed requests with their
    faults (`rejects`), and each request's stage counts and agent coverage (`audit`). A run replaces
    only what belongs to its own requests.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ):
        self._spark = spark
        self._location = location
        self._rules = rules
        self.manifest, self.rejects, self.audit = map(
            self._table, ("manifest", "rejects", "audit")
        )

    @storage.tidy()
    def publish(
        self,
        workbooks: DataFrame,
        requests: DataFrame,
        layouts: Mapping[str, ReportLayout],
        audited: bool = True,
    ) -> dict[str, DataFrame]:
        """Publish a report for each request, using the layout selected by `assign_layouts`.

        Returns this run's stored rows for each layout, keyed by `request_id` and `row_no`.
        """
        is_ok = F.col("status") == "ok"
        with storage.workspace(self._spark) as materialize:
            sheets = materialize(read_latest_sheets(workbooks))
            validated = materialize(
                with_request_tags(assign_layouts(sheets, layouts), requests)
            )

            def publish_layout(
                name: str,
            ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
                layout = layouts[name]
                layout_requests = validated.filter(is_ok & (F.col("layout") == name))
                layout_sheets = filter_sheets_by_requests(layout_requests, sheets)
                extracts = sheets_to_extracts(
                    layout_sheets, layout.dialects, layout.stand_ins
                )
                report = layout.report(extracts, self._rules).withColumnRenamed(
                    "row_id", "row_no"
                )
                rows = self._table(f"tables/{name}").upsert(
                    move_columns_to_front(report, _ROW_KEY), validated
                )
                headers = resolve_export_headers(
                    rows.columns[2:], layout.headers, layout.header_map
                )
                manifest_entries = layout_requests.select(
                    "request_id", "layout", *TAG_COLUMNS
                )
                files = _write_reports_with_full_paths(
                    manifest_entries, rows, self._location, headers, REQUEST_SCOPE
                )
                return (
                    rows,
                    files,
                    audits.count_request_rows(extracts, rows) if audited else None,
                )

            results = run_concurrently(
                self._spark, *(partial(publish_layout, name) for name in layouts)
            )
            tables, files, counts = zip(*results)
            upserts = [
                (self.manifest, _union_by_name(files)),
                (self.rejects, validated.filter(~is_ok)),
            ]
            if audited:
                statuses = validated.select("request_id", *INTAKE_KEYS, "status")
                upserts.append(
                    (
                        self.audit,
                        audits.build_request_audit(statuses, _union_by_name(counts)),
                    )
                )
            run_concurrently(
                self._spark,
                *(partial(table.upsert, rows, validated) for table, rows in upserts),
            )
        return dict(zip(layouts, tables))

    def rows(self, layout: str) -> DataFrame:
        """Return the stored rows of all requests whose latest report uses this layout."""
        request_ids = (
            self.manifest.read().filter(F.col("layout") == layout).select("request_id")
        )
        return null_safe_join(
            self._table(f"tables/{layout}").read(), request_ids, REQUEST_SCOPE, "semi"
        )

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(
            self._spark, posixpath.join(self._location, name), REQUEST_SCOPE
        )


class ReportArchive:
    """Every report ever made, as `<location>/<request id>/<version>/final_enrolment_report.xlsx`.

    Each upload that leaves its request with three sound workbooks adds the next version. `manifest`
    lists the versions, and `statuses` says which requests wait or have failed. A run ends by
    storing, in one commit, each request's latest sheets, its count of versions and the ids of all
    its workbooks. Until then, running it again makes the same versions once more, and afterwards
    its workbooks are skipped.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ):
        self._location, self._rules = location, rules
        self.manifest = KeyedTable(
            spark, f"{location}/manifest", ["request_id", "version"]
        )
        self.statuses = KeyedTable(spark, f"{location}/statuses", REQUEST_SCOPE)
        self._held = KeyedTable(
            spark, f"{location}/held", REQUEST_SCOPE, looked_up_by="request_id"
        )

    @storage.tidy()
    def add(self, workbooks: DataFrame, requests: DataFrame) -> None:
        """Ingest new workbooks, ordering them after earlier runs regardless of their timestamps."""
        with storage.workspace(workbooks.sparkSession) as materialize:
            sheets, seen_ids = self._with_held_sheets(workbooks, materialize)
            sequenced_sheets = sheets.withColumn(
                "order", F.struct(F.isnull("versions"), "order")
            )
            upload_window = Window.partitionBy("request_id").orderBy("order")
            is_new_version = F.isnull("versions") & (F.col("status") == "ok")
            base_version = F.coalesce(F.max("versions").over(upload_window), F.lit(0))
            uploads = materialize(
                validate_after_each_upload(sequenced_sheets).withColumns(
                    {
                        "adds_one": is_new_version,
                        "version": (
                            base_version
                            + F.count_if(is_new_version).over(upload_window)
                        ).cast("int"),
                        "is_last": F.lead("workbook_id").over(upload_window).isNull(),
                    }
                )
            )
            versions = with_request_tags(
                uploads.filter("adds_one"), requests, INTAKE_KEYS
            )
            self.manifest.upsert(self._write_versions(versions, sheets, materialize))

            latest_uploads = uploads.filter("is_last")
            self.statuses.upsert(
                latest_uploads.select("request_id", "status", "failed_kind")
            )
            version_counts = latest_uploads.select(
                _explode_workbook_ids(), F.col("version").alias("versions")
            )
            latest_sheets = sheets.drop("versions").join(version_counts, "workbook_id")
            seen_ids = seen_ids.union(uploads.select(*seen_ids.columns)).distinct()
            self._held.upsert(
                latest_sheets.unionByName(seen_ids, allowMissingColumns=True)
            )

    def _with_held_sheets(
        self, workbooks: DataFrame, materialize: storage.Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Union the sheets of new workbooks with the stored sheets of the same requests.

        Only stored sheets have a non-null `versions`. Also returns the IDs of all workbooks
        previously ingested for those requests.
        """
        supported_workbooks = workbooks.filter(F.col("kind").isin(*KINDS))
        order = upload_order(workbooks).alias("order")
        files = supported_workbooks.select(
            "workbook_id", "request_id", "kind", order, "file_bytes"
        )

        def decode(df: DataFrame) -> DataFrame:
            return read_sheets(df).withColumn("versions", F.lit(None).cast("int"))

        state = materialize(
            self._held.read(
                among=supported_workbooks.select("request_id"), like=decode(files)
            )
        )
        seen_ids = state.select("request_id", "workbook_id").distinct()
        # Filter out ingested files before decoding only if that avoids shuffling their bytes.
        if (collected_ids := collect_if_small(seen_ids)) is not None:
            new_sheets = decode(
                null_safe_join(
                    files,
                    broadcast_collected(collected_ids, seen_ids),
                    seen_ids.columns,
                    "anti",
                )
            )
        else:
            new_sheets = null_safe_join(
                decode(files), seen_ids, seen_ids.columns, "anti"
            )
        return (
            materialize(new_sheets.unionByName(state.dropna(subset="versions"))),
            seen_ids,
        )

    def _write_versions(
        self, versions: DataFrame, sheets: DataFrame, materialize: storage.Materializer
    ) -> DataFrame:
        """Write each version's report, treating it as a separate request keyed by its upload's ID."""
        version_inputs = versions.select(
            F.col("workbook_id").alias("request_id"), _explode_workbook_ids()
        )
        version_sheets = sheets.drop("request_id", "order", "versions").join(
            version_inputs, "workbook_id"
        )
        report = LAYOUTS["current"].report(
            sheets_to_extracts(version_sheets), self._rules
        )
        report = report.withColumnsRenamed(
            {"request_id": "workbook_id", "row_id": "row_no"}
        )
        headers = resolve_export_headers(
            report.drop("workbook_id", "row_no").columns, {}, {}
        )

        key_columns = list(self.manifest.keys)
        rows = materialize(
            null_safe_join(
                report, versions.select("workbook_id", *key_columns), ["workbook_id"]
            )
        )
        manifest_entries = versions.select(
            *key_columns, *INTAKE_KEYS, *WORKBOOK_ID_COLUMNS
        )
        files = _write_reports_with_full_paths(
            manifest_entries, rows, self._location, headers, key_columns
        )
        files = files.drop("data_rows", "files")
        metrics = compute_report_metrics(rows, key_columns)
        return fill_null_amounts(
            null_safe_join(files, metrics, key_columns),
            metrics.drop(*key_columns).columns,
        )


def write_report_workbooks(
    manifest_entries: DataFrame,
    rows: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    key_columns: Sequence[str],
) -> DataFrame:
    """Write a workbook for each manifest entry, in a subfolder named after its `key_columns` values.

    Returns the entries with their relative `path`, `data_rows` and number of `files`. A report that
    exceeds the sheet row limit is split into additional numbered workbooks in the same folder.
    """
    stem = F.concat_ws(
        "/", *(F.format_string("%s", name) for name in key_columns), F.lit(REPORT_NAME)
    )
    sharded = assign_shards(rows.withColumnRenamed("row_no", "row_id"), "row_id", stem)
    written = write_workbook_files(
        repartition_into_runs(sharded, [*key_columns, "shard"]),
        folder,
        headers,
        key_columns,
    )
    sizes = written.groupBy(*key_columns).agg(
        F.sum("data_rows").alias("data_rows"), F.count("*").alias("files")
    )
    files = null_safe_join(
        manifest_entries.withColumn("path", F.concat(stem, F.lit(".xlsx"))),
        sizes,
        key_columns,
    )
    header_only = files.filter(F.isnull("files"))
    header_only = header_only.withColumn("file_bytes", F.lit(empty_workbook(headers)))
    write_files(header_only, folder)
    return files.fillna({"data_rows": 0, "files": 1})


def _write_reports_with_full_paths(
    manifest_entries: DataFrame,
    rows: DataFrame,
    folder: str,
    headers: Mapping[str, str],
    key_columns: Sequence[str],
) -> DataFrame:
    files = write_report_workbooks(manifest_entries, rows, folder, headers, key_columns)
    return files.withColumn("path", F.concat(F.lit(posixpath.join(folder, "")), "path"))


def _explode_workbook_ids() -> Column:
    return F.explode(F.array(*WORKBOOK_ID_COLUMNS)).alias("workbook_id")


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
