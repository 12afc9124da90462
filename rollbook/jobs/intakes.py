"""Per-request report tables that support reruns, resubmissions and backlog processing."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.operators.columns import fill_null_amounts
from rollbook.operators.dedupe import keep_last_per_key
from rollbook.operators.joins import null_safe_join
from rollbook.plans.intakes import (
    REQUEST_SCOPE,
    filter_eligible_requests,
    filter_extracts_by_request,
    compute_report_metrics,
    request_reports,
    submission_order,
    with_request_tags,
)
from rollbook.plans.reports import current_report
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import INTAKE_KEYS, Extracts
from rollbook.sinks.keyed_table import KeyedTable


class RequestReportStore:
    """Stores each request's report, partitioned for selective reads by university and intake.

    The table is partitioned by a hash of the intake tags rather than by their values. This keeps
    the partition count fixed and lets tags that are empty or contain '/' be stored as ordinary
    values. Rows are sorted by intake within each partition, so readers can skip the row groups of
    other intakes. `buckets` must not change for the lifetime of the table.

    A request's tags may change when it is reprocessed. The store therefore tracks every partition
    a request has been written to, and an update deletes its old rows from all of them. Readers
    only need to scan the intake's own partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int = 16,
        rules: Rules = DEFAULT_RULES,
    ):
        key_columns = [*REQUEST_SCOPE, "intake_bucket"]
        self._table = KeyedTable(
            spark, location, key_columns, ["intake_bucket"], INTAKE_KEYS
        )
        self._places = KeyedTable(spark, posixpath.join(location, "places"), keys=())
        self._buckets = buckets
        self._rules = rules

    def publish(self, extracts: Extracts, requests: DataFrame) -> None:
        """Build and upsert the report of every request that has applications in `extracts`."""
        self._replace(extracts.applications, extracts, requests)

    def rerun(self, extracts: Extracts, requests: DataFrame) -> None:
        """Rebuild reports for `requests` only, deleting those that no longer have applications."""
        self._replace(
            requests, filter_extracts_by_request(extracts, requests), requests
        )

    def read(self) -> DataFrame:
        """Read all stored reports."""
        return self._table.read().drop("intake_bucket")

    def read_intake(self, uni_id: str, intake_id: str) -> DataFrame:
        """Read the stored reports for one university and intake."""
        partition_filter = F.col("intake_bucket") == self._bucket(
            F.lit(uni_id), F.lit(intake_id)
        )
        intake_filter = (F.col("uni_id") == uni_id) & (F.col("intake_id") == intake_id)
        return (
            self._table.read(within=partition_filter)
            .filter(intake_filter)
            .drop("intake_bucket")
        )

    def read_intakes(self, intakes: DataFrame) -> DataFrame:
        """Read the stored reports for the given `intakes`, treating null tags as ''.

        Dynamic partition pruning limits the scan to the matching partitions. Only their bucket ids
        are broadcast, regardless of the number of intakes.
        """
        intake_keys = intakes.select(*INTAKE_KEYS).fillna("")
        bucket = self._bucket(*map(F.col, INTAKE_KEYS)).alias("wanted_bucket")
        # Spark applies dynamic partition pruning only if the joined table has a filter, even a no-op.
        bucket_ids = (
            intake_keys.select(bucket)
            .filter(F.col("wanted_bucket") < self._buckets)
            .distinct()
        )
        reports = self._table.read(
            within=F.col("intake_bucket").isin(F.broadcast(bucket_ids))
        )
        return null_safe_join(
            reports, intake_keys.distinct(), INTAKE_KEYS, "semi"
        ).drop("intake_bucket")

    @storage.tidy()
    def _replace(
        self, targets: DataFrame, extracts: Extracts, requests: DataFrame
    ) -> None:
        """Replace the reports of the requests in `targets`.

        Partitions are recorded first: after an interrupted run, an entry with no rows is harmless.
        """
        bucket = self._bucket(*map(F.col, INTAKE_KEYS)).alias("intake_bucket")
        request_ids = targets.select("request_id").distinct()
        partitions = with_request_tags(request_ids, requests, INTAKE_KEYS).select(
            "request_id", bucket
        )
        previous_partitions = self._places.read(
            among=request_ids, like=partitions
        ).distinct()
        self._places.upsert(partitions.subtract(previous_partitions))
        reports = request_reports(extracts, requests, self._rules)
        self._table.upsert(reports.select("*", bucket), cleared=previous_partitions)

    def _bucket(self, uni_id: Column, intake_id: Column) -> Column:
        return F.pmod(F.xxhash64(uni_id, intake_id), F.lit(self._buckets))


class IntakeReportStore:
    """Stores the report of the latest request for each university and intake."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ):
        self._table = KeyedTable(spark, location, INTAKE_KEYS)
        self._rules = rules

    @storage.tidy()
    def merge(self, extracts: Extracts, requests: DataFrame) -> None:
        """Upsert, in a single commit, each intake that has a newer submission in `requests`.

        Stale and duplicate requests are ignored, so requests can be merged in any order.
        """
        eligible = filter_eligible_requests(requests, extracts.applications)
        latest = keep_last_per_key(eligible, INTAKE_KEYS, submission_order())
        published = (
            self._table.read(like=eligible)
            .groupBy(*INTAKE_KEYS)
            .agg(F.max(submission_order()).alias("published"))
        )
        newer = latest.join(published, list(INTAKE_KEYS), "left").filter(
            F.col("published").isNull() | (submission_order() > F.col("published"))
        )
        with storage.staged(newer.drop("published")) as updates:
            reports = current_report(
                filter_extracts_by_request(extracts, updates),
                REQUEST_SCOPE,
                self._rules,
            )
            self._table.upsert(null_safe_join(reports, updates, REQUEST_SCOPE))

    def read(self) -> DataFrame:
        """Read the published reports, including each request's intake and `requested_at`."""
        return self._table.read()


class ReportBacklogProcessor:
    """Processes report requests in batches (waves) and can resume after an interruption.

    Each batch commits its reports and then checkpoints its requests as finished. A request with no
    checkpoint is reprocessed, and its new rows replace any left by an interrupted run.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ):
        self.reports = KeyedTable(
            spark, posixpath.join(location, "reports"), REQUEST_SCOPE
        )
        self.finished = KeyedTable(
            spark, posixpath.join(location, "finished"), REQUEST_SCOPE
        )
        self._rules = rules

    def pending(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have not been checkpointed as finished."""
        finished = self.finished.read(like=requests.select("request_id"))
        return requests.join(finished, "request_id", "anti")

    @storage.tidy()
    def work(
        self,
        extracts: Extracts,
        requests: DataFrame,
        waves: int = 1,
        stop_after: int | None = None,
    ) -> int:
        """Process pending requests in `waves` batches of similar size; return the number completed.

        Each batch covers a range of request ids, so its scans can skip the rest of the extracts.
        `stop_after` limits the number of batches, leaving the remainder for a later run.
        """
        pending = self.pending(requests)
        quantiles = [batch_no / waves for batch_no in range(1, waves + 1)]
        boundaries, max_id = pending.agg(
            F.percentile_approx("request_id", quantiles), F.max("request_id")
        ).first()
        upper_bounds = (
            [] if max_id is None else sorted({*boundaries[:-1], max_id})[:stop_after]
        )
        for upper_bound in upper_bounds:
            with storage.staged(
                self.pending(requests).filter(F.col("request_id") <= upper_bound)
            ) as batch:
                report_rows = request_reports(
                    filter_extracts_by_request(extracts, batch), batch, self._rules
                )
                self.reports.upsert(report_rows, cleared=batch)
                self.finished.upsert(batch.select("request_id"))
        return len(upper_bounds)

    def status(self, requests: DataFrame) -> DataFrame:
        """Return each request's stored status ('published', 'empty' or 'pending') and metrics."""
        request_ids = requests.select("request_id")
        schema_template = request_ids.withColumns(
            {"agent_code": F.lit(""), "commissionable_amount": F.lit(0)}
        )
        metrics = compute_report_metrics(
            self.reports.read(like=schema_template), REQUEST_SCOPE
        )
        finished = self.finished.read(like=request_ids).withColumn(
            "finished", F.lit(True)
        )
        status = (
            F.when(F.col("finished").isNull(), "pending")
            .when(F.col("report_rows").isNull(), "empty")
            .otherwise("published")
        )
        metric_columns = metrics.columns[1:]
        joined = request_ids.join(finished, "request_id", "left").join(
            metrics, "request_id", "left"
        )
        return fill_null_amounts(
            joined.select("request_id", status.alias("status"), *metric_columns),
            metric_columns,
        )
