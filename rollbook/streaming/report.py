"""Incrementally update the enrolment report from the application, agent and fee streams."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.plans.agents import AGENT_RECORD_COLUMNS, is_joinable
from rollbook.plans.applications import with_typed_id
from rollbook.plans.fees import (
    MAX_FEE_COLUMNS,
    filter_enrolled_entries,
    filter_priced_entries,
)
from rollbook.plans.reports import (
    CURRENT_COLUMNS,
    build_current_layout,
    build_student_facts,
)
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import KINDS, TABLE_SCHEMAS
from rollbook.streaming.job import StreamJob


class ReportStream(StreamJob):
    """Maintain one report row per application, published on arrival with the data available.

    Each micro-batch merges its agent records and fees into one stored row per student. It then
    upserts report rows for its own applications, and for earlier applications of students whose
    agent or amounts changed. This avoids rewriting a high-volume account on every batch.
    """

    inputs = KINDS
    keys = ("row_id",)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Sequence[str] = CURRENT_COLUMNS,
        rules: Rules = DEFAULT_RULES,
    ):
        if rules.date_rule != "each":
            raise ValueError(
                "date formats are inferred from whole uploads, not from batches"
            )
        super().__init__(spark, location, rules)
        self.applications = self._table("applications", [], looked_up_by="student_id")
        self.students = self._table(
            "students", ["student_id"], looked_up_by="student_id"
        )
        self._columns = columns

    def _changes(
        self, applications: DataFrame, agents: DataFrame, fees: DataFrame
    ) -> DataFrame:
        streams = zip(
            KINDS,
            (
                applications,
                agents,
                filter_enrolled_entries(filter_priced_entries(fees)),
            ),
        )
        tagged_streams = (
            stream.withColumn("kind", F.lit(kind)) for kind, stream in streams
        )
        return with_typed_id(
            reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_streams
            )
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Each use of a micro-batch rereads all its columns. Materialize it to allow column pruning.
        with storage.staged(batch) as staged_batch:
            applications, agents, fees = (
                staged_batch.filter(F.col("kind") == kind).select(
                    TABLE_SCHEMAS[kind].names
                )
                for kind in KINDS
            )
            facts = build_student_facts(agents, fees, rules=self.rules)
            new_facts = facts.filter(is_joinable(self.rules)).drop("fee_rows")
            stored_facts = self.students.read(
                batch_id, among=staged_batch.select("student_id"), like=new_facts
            )
            with storage.staged(
                _merge_student_facts(stored_facts, new_facts)
            ) as students:
                changed_students = students.filter("changed").drop("changed")
                prior_applications = self.applications.read(
                    batch_id,
                    among=changed_students.select("student_id"),
                    like=applications,
                )
                report = build_current_layout(
                    applications.union(prior_applications), students, rules=self.rules
                )
                changes = [
                    (self.students, changed_students),
                    (self.applications, applications),
                    (self.result, report.select("row_id", *self._columns)),
                ]
                self._commit_all(changes, batch_id)


def _merge_student_facts(stored_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Merge the facts into one row per student, flagging new or updated rows as `changed`."""
    order_col = "agent_row_id"
    version = F.struct(order_col, *MAX_FEE_COLUMNS)
    first_agent_aggs = (
        F.min_by(column, order_col).alias(column)
        for column in (order_col, *AGENT_RECORD_COLUMNS)
    )
    return (
        new_facts.unionByName(
            stored_facts.withColumn("stored", version), allowMissingColumns=True
        )
        .groupBy("student_id")
        .agg(
            *first_agent_aggs,
            *(F.max(column).alias(column) for column in (*MAX_FEE_COLUMNS, "stored"))
        )
        .withColumn("changed", ~version.eqNullSafe(F.col("stored")))
        .drop("stored")
    )
