"""Streaming jobs whose results depend on multiple files: bundles and uploaded workbooks.

Inputs are buffered in a stored table rather than in streaming state, because they are large and
may be needed again at any time. Each micro-batch reruns the batch plan for the affected keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.joins import null_safe_join
from rollbook.operators.partitioning import repartition_if_needed
from rollbook.plans.bundles import FILES_PER_BUNDLE, judge_bundles
from rollbook.plans.intakes import REQUEST_SCOPE
from rollbook.plans.merges import merge_valid_bundles
from rollbook.plans.uploads import (
    read_latest_sheets,
    validate_upload_requests,
    build_uploaded_reports,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.streaming.job import StreamJob


class BundleMergeStream(StreamJob):
    """Track the status of each bundle in `bundles`: 'waiting' for files, 'merged' or 'rejected'.

    An earlier merge is retracted if the bundle receives more files than expected.
    """

    inputs = ("bundle_files",)
    keys = ("bundle_id",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bundles: DataFrame,
        files_per_bundle: int = FILES_PER_BUNDLE,
    ):
        super().__init__(spark, location)
        self.held = self._table("held_files", [], looked_up_by="bundle_id")
        self._bundles = bundles
        self._files_per_bundle = files_per_bundle

    def _changes(self, bundle_files: DataFrame) -> DataFrame:
        return bundle_files.drop("received_at")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.held.upsert(batch, number=batch_id)
        affected_ids = batch.select("bundle_id").distinct()
        bundles = self._bundles.join(affected_ids, "bundle_id", "semi")
        status = (
            F.when(F.col("file_count") < self._files_per_bundle, "waiting")
            .when(F.col("error").isNull(), "merged")
            .otherwise("rejected")
        )
        with (
            storage.staged(self.held.read(among=affected_ids)) as files,
            storage.staged(
                judge_bundles(bundles, files, self._files_per_bundle)
            ) as validated,
        ):
            results = merge_valid_bundles(validated, files).withColumn("status", status)
            columns = (
                "bundle_id",
                "file_count",
                "status",
                "location",
                "content",
                "file_size",
            )
            self.result.upsert(results.select(*columns), number=batch_id)


class UploadedReportStream(StreamJob):
    """Maintain a report for each request whose three latest workbooks are valid.

    A re-uploaded workbook replaces or retracts the whole report. `statuses` tracks every request,
    including failed ones and those waiting for a workbook. Workbooks are decoded once, on arrival.
    """

    inputs = ("workbooks",)
    keys = REQUEST_SCOPE

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        requests: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, location, rules)
        self.held = self._table(
            "held_sheets", ["request_id", "kind"], looked_up_by="request_id"
        )
        self.statuses = self._table("statuses", REQUEST_SCOPE)
        self._requests = requests

    def _changes(self, workbooks: DataFrame) -> DataFrame:
        return workbooks.select("workbook_id", "request_id", "kind", "file_bytes")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_ids = batch.select("request_id")
        join_keys = list(self.held.keys)
        stored_sheets = self.held.read(batch_id, among=affected_ids, like=batch)
        stored_versions = stored_sheets.groupBy(*join_keys).agg(
            F.max("workbook_id").alias("held")
        )
        is_newer = F.col("held").isNull() | (F.col("workbook_id") > F.col("held"))
        incoming = null_safe_join(
            read_latest_sheets(repartition_if_needed(batch, "workbook_id")),
            stored_versions,
            join_keys,
        )
        self.held.upsert(incoming.filter(is_newer).drop("held"), number=batch_id)

        with (
            storage.staged(self.held.read(among=affected_ids)) as sheets,
            storage.staged(validate_upload_requests(sheets)) as validated,
        ):
            reports = build_uploaded_reports(
                sheets, validated, self._requests, rules=self.rules
            )
            self.statuses.upsert(validated, number=batch_id)
            self.result.upsert(reports, cleared=validated, number=batch_id)
