"""Attribution of applications to agencies.

Throughout the plans, `scope` lists the additional join keys used to match students: empty for a
single report over all rows, or `request_id` for a separate report per request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import first_non_empty, first_non_empty_label
from rollbook.operators.columns import cast_columns
from rollbook.operators.dedupe import keep_first_per_key
from rollbook.operators.joins import null_safe_join
from rollbook.plans.applications import with_typed_id
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.schemas import CELL_TYPES, TypeMap

AGENT_COLUMNS = ("agent_code", "agent_source", "agent_name")
POST_APP_AGENT_COLUMNS = ("agent_code_post_app", "post_app_agent")
AGENT_RECORD_COLUMNS = ("assisting_code", "assisting_name", *POST_APP_AGENT_COLUMNS)


def get_first_agent_records(
    agents: DataFrame, scope: Sequence[str] = (), types: TypeMap = CELL_TYPES
) -> DataFrame:
    """Return each student's first record in file order, even if empty, with its `agent_row_id`.

    All records without a valid ID are treated as one student.
    """
    keys = [*scope, "student_id"]
    records = agents.select(
        *keys, F.col("row_id").alias("agent_row_id"), *AGENT_RECORD_COLUMNS
    )
    return keep_first_per_key(cast_columns(records, types), keys, "agent_row_id")


def is_joinable(rules: Rules) -> Column:
    """Return whether a per-student row can be joined.

    A row with a null ID qualifies only if it has an agent record and `match_missing_ids` is set.
    """
    has_id = F.col("student_id").isNotNull()
    return (
        has_id | F.col("agent_row_id").isNotNull()
        if rules.match_missing_ids
        else has_id
    )


def join_agent_records(
    applications: DataFrame,
    agents: DataFrame,
    scope: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cast `student_id` and left-join each application to its student's first agent record."""
    records = get_first_agent_records(agents, scope).filter(is_joinable(rules))
    return null_safe_join(with_typed_id(applications), records, [*scope, "student_id"])


def resolve_agent(joined: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `AGENT_COLUMNS` to applications already joined to their agent record.

    The application's own value takes precedence if it is non-empty. Code and name are resolved
    independently, so they may come from different source systems.
    """
    sources = {
        "agency_code": rules.applications_source,
        "assisting_code": rules.agents_source,
    }
    return joined.withColumns(
        {
            "agent_code": first_non_empty(*sources),
            "agent_source": first_non_empty_label(sources),
            "agent_name": F.coalesce(
                first_non_empty("agency_name", "assisting_name"), F.lit("")
            ),
        }
    )
