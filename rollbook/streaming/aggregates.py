"""Streaming aggregations. State is one small row per key, and only changed keys are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.text import is_blank, blank_to_placeholder
from rollbook.operators.columns import cast_columns
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.operators.joins import materialize_lookup, null_safe_join
from rollbook.plans.agents import AGENT_RECORD_COLUMNS
from rollbook.plans.applications import classify, is_registered, with_typed_id
from rollbook.plans.fees import compute_fee_metrics
from rollbook.schemas import CELL_TYPES
from rollbook.streaming.job import StreamJob


class FeeMetricsStream(StreamJob):
    """Track clamped fee metrics, ledger row count and latest arrival time per enrolled student."""

    inputs = ("fees",)
    keys = ("student_id",)

    def _changes(self, fees: DataFrame) -> DataFrame:
        last_received_at = F.max("received_at").alias("last_received_at")
        return compute_fee_metrics(fees, rules=self.rules, extra=[last_received_at])


class FirstAgentStream(StreamJob):
    """Track each student's first agent record in file order, even if that record arrives late."""

    inputs = ("agents",)
    keys = ("student_id",)

    def _changes(self, agents: DataFrame) -> DataFrame:
        records = with_typed_id(agents).select(
            "row_id", "student_id", *AGENT_RECORD_COLUMNS
        )
        deduped = keep_first_per_key(
            records, self.keys, "row_id", F.count("*").alias("rows_seen")
        )
        return deduped.select(*records.columns, "rows_seen")


class WeeklyApplicationsStream(StreamJob):
    """Count applications by study level and application week. Weeks start on Monday."""

    inputs = ("applications",)
    keys = ("week_start", "level")

    def _changes(self, applications: DataFrame) -> DataFrame:
        application_date = F.col("application_date").cast("date")
        return (
            classify(applications, self.rules)
            .filter(application_date.isNotNull())
            .groupBy(
                F.date_sub(application_date, F.weekday(application_date)).alias(
                    "week_start"
                ),
                blank_to_placeholder("level").alias("level"),
            )
            .agg(
                F.count("*").alias("applications"),
                F.count_if(is_registered()).alias("enrolled"),
                F.count_if(~is_blank("agency_code")).alias("with_agency"),
            )
        )


class LoadQualityStream(StreamJob):
    """Count total, invalid and late fee rows by arrival date and university.

    A row is late if it arrived more than 24 hours after its request. Each batch is pre-aggregated
    by request and day before the join to requests, so one huge request does not skew the join and
    tasks hold no per-row state. The batch counts are then added to the stored totals.
    """

    inputs = ("fees",)
    keys = ("received_day", "uni_id")
    _COUNTS = ("fee_rows", "unusable_ids", "unusable_amounts", "late_rows")
    _REQUEST_DAY = ("request_id", "received_day")

    def __init__(self, spark: SparkSession, location: str, requests: DataFrame):
        super().__init__(spark, location)
        due_at = F.col("requested_at") + F.expr("INTERVAL 24 HOURS")
        self._requests = requests.select("request_id", "uni_id", due_at.alias("due_at"))

    def _changes(self, fees: DataFrame) -> DataFrame:
        return fees.select("request_id", "received_at", "student_id", "amount")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        fees = batch.withColumn("received_day", F.col("received_at").cast("date"))
        request_counts = (
            cast_columns(fees, CELL_TYPES)
            .groupBy(*self._REQUEST_DAY)
            .agg(
                F.count("*").alias("fee_rows"),
                F.count_if(F.col("student_id").isNull()).alias("unusable_ids"),
                F.count_if(F.col("amount").isNull()).alias("unusable_amounts"),
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
            )
        )
        enriched = null_safe_join(request_counts, self._requests, ["request_id"])
        with (
            storage.staged(
                enriched.withColumn("uni_id", F.coalesce("uni_id", F.lit("")))
            ) as daily_counts,
            storage.staged(
                self._add_up(self._with_late_rows(daily_counts, fees))
            ) as deltas,
        ):
            stored = self.result.read(
                before=batch_id, among=deltas.select(*self.keys), like=deltas
            )
            self.result.upsert(self._add_up(deltas.union(stored)), number=batch_id)

    def _with_late_rows(self, daily_counts: DataFrame, fees: DataFrame) -> DataFrame:
        """Return `daily_counts` with partial `late_rows` counts, ready to be summed.

        A day's rows are either all late or all on time, unless they straddle the deadline. Each
        request has at most one such day, and only that day needs a row-level check.
        """
        due_at = F.col("due_at")
        all_late = F.col("first_at") > due_at
        any_late = F.col("last_at") > due_at
        boundary_days = daily_counts.filter(any_late & ~all_late).select(
            *self._REQUEST_DAY, "uni_id", due_at
        )
        boundary_late_rows = (
            null_safe_join(
                fees, materialize_lookup(boundary_days), self._REQUEST_DAY, "inner"
            )
            .filter(F.col("received_at") > due_at)
            .select(*self.keys, F.lit(1).alias("late_rows"))
        )
        full_day_counts = daily_counts.withColumn(
            "late_rows", F.when(all_late, F.col("fee_rows")).otherwise(0)
        )
        return full_day_counts.unionByName(boundary_late_rows, allowMissingColumns=True)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
