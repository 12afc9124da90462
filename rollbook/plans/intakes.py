"""Per-request reports, built for all universities and intakes at once.

An intake is identified by its exact `uni_id` and `intake_id`; it may be submitted several times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook import storage
from rollbook.functions.numbers import sum_money
from rollbook.functions.text import PLACEHOLDER, is_non_empty
from rollbook.operators.joins import null_safe_join, key_range_filter
from rollbook.plans.applications import get_first_applications
from rollbook.plans.reports import CURRENT_COLUMNS, current_report
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import INTAKE_KEYS, TAG_COLUMNS, Extracts

REQUEST_SCOPE = ("request_id",)
MAX_BROADCAST_REQUESTS = 1_000_000


def submission_order() -> Column:
    """Return a sort key that orders an intake's requests from earliest to latest."""
    return F.struct("requested_at", "request_id")


def with_request_tags(
    rows: DataFrame, requests: DataFrame, tags: Sequence[str] = TAG_COLUMNS
) -> DataFrame:
    """Add the tags of each row's request, using '' for null tags and unmatched requests."""
    tagged = null_safe_join(rows, requests.select("request_id", *tags), REQUEST_SCOPE)
    return tagged.fillna("", subset=list(tags))


def request_reports(
    extracts: Extracts, requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the current report for each request from only its own rows, and add its tags."""
    reports = with_request_tags(
        current_report(extracts, REQUEST_SCOPE, rules), requests
    )
    return reports.select("row_id", "request_id", *TAG_COLUMNS, *CURRENT_COLUMNS)


def compute_report_metrics(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each report's row count, count of rows with an agent, and commissionable total."""
    return reports.groupBy(*keys).agg(
        F.count("*").alias("report_rows"),
        F.count_if(F.col("agent_code") != PLACEHOLDER).alias("rows_with_agent"),
        sum_money("commissionable_amount").alias("commissionable_total"),
    )


def filter_extracts_by_request(extracts: Extracts, requests: DataFrame) -> Extracts:
    """Filter the extracts so that they produce reports for `requests` only.

    The id range is pushed down to the scans. If the ids are few enough to broadcast, all three
    extracts are then semi-joined to them. Otherwise only the applications are, because reducing
    agents and fees to one row per student is far cheaper than shuffling their raw rows.
    """
    request_ids = requests.select("request_id")
    in_range = key_range_filter(request_ids)
    pruned = Extracts(*(rows.filter(in_range) for rows in extracts))
    if request_ids.count() <= MAX_BROADCAST_REQUESTS:
        return Extracts(
            *(
                rows.join(F.broadcast(request_ids), "request_id", "semi")
                for rows in pruned
            )
        )
    return pruned._replace(
        applications=null_safe_join(
            pruned.applications, request_ids, REQUEST_SCOPE, "semi"
        )
    )


def filter_eligible_requests(requests: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the requests that have non-empty intake keys and at least one application."""
    with_intake_keys = requests.filter(
        is_non_empty("uni_id") & is_non_empty("intake_id")
    )
    submitted_ids = applications.select("request_id").distinct()
    return with_intake_keys.join(submitted_ids, "request_id").select(
        "request_id", *INTAKE_KEYS, "requested_at"
    )


@storage.settled
def intake_changes(extracts: Extracts, requests: DataFrame) -> DataFrame:
    """Return the students added, removed or changed between each intake's last two submissions.

    Students are compared on their first application, and count as changed if the agent code or
    the commissionable amount differs.
    """
    recency = F.row_number().over(
        Window.partitionBy(*INTAKE_KEYS).orderBy(submission_order().desc())
    )
    last_two_requests = storage.stage(
        filter_eligible_requests(requests, extracts.applications)
        .withColumn("recency", recency)
        .filter(F.col("recency") <= 2)
        .withColumn("sendings", F.count("*").over(Window.partitionBy(*INTAKE_KEYS)))
        .filter(F.col("sendings") == 2)
        .select("request_id", *INTAKE_KEYS, "recency")
    )
    extracts = filter_extracts_by_request(extracts, last_two_requests)
    first_applications = get_first_applications(extracts.applications, REQUEST_SCOPE)
    reports = current_report(
        extracts._replace(applications=first_applications), REQUEST_SCOPE
    )

    def value_at_recency(recency: int, column: str) -> Column:
        return F.max(F.when(F.col("recency") == recency, F.col(column)))

    diff_columns = {
        "old_agent_code": value_at_recency(2, "agent_code"),
        "new_agent_code": value_at_recency(1, "agent_code"),
        "old_amount": value_at_recency(2, "commissionable_amount"),
        "new_amount": value_at_recency(1, "commissionable_amount"),
    }
    old_code, new_code, old_amount, new_amount = diff_columns.values()
    change_type = (
        F.when(old_code.isNull(), "added")
        .when(new_code.isNull(), "removed")
        .when((old_code != new_code) | (old_amount != new_amount), "changed")
    )
    return (
        null_safe_join(reports, last_two_requests, REQUEST_SCOPE, "inner")
        .groupBy(*INTAKE_KEYS, "applicant_no")
        .agg(
            change_type.alias("change_type"),
            *(diff_columns[name].alias(name) for name in diff_columns),
        )
        .filter(F.col("change_type").isNotNull())
    )
