"""DuckDB SQL reference queries for the effects of each cleaning rule."""

from rollbook.queries.cells_sql import (
    academic_year,
    fill_blank,
    money,
    strip_whitespace,
)
from rollbook.queries.steps_sql import (
    CLAMPED_FEES,
    IS_DEPOSIT,
    IS_REDUCTION,
    IS_TUITION,
    TYPED_ID,
    classify_applications,
    join_agents,
)

_UNPIVOTED_CELLS = """
FROM applications UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, request_id, received_at))))"""


def _count_by_sql(columns: str, source: str, condition: str = "true") -> str:
    return f"""
    SELECT {columns}, count(*) AS applications FROM ({source}) WHERE {condition} GROUP BY ALL"""


def _year_summary_sql(year_expr: str) -> str:
    date_range = "min(application_date) AS first_application, max(application_date) AS last_application"
    return _count_by_sql(
        f"{year_expr} AS academic_year, {date_range}", classify_applications()
    )


def _entries(condition: str) -> str:
    return f"""
    SELECT id AS student_id, count(*) AS entries, min(value) AS lowest, max(value) AS highest
    FROM (SELECT *, {TYPED_ID} AS id, {money("amount")} AS value FROM fees)
    WHERE enrolment_status = 'EN' AND id IS NOT NULL AND {condition}
    GROUP BY id"""


BLANK_VARIANTS = _count_by_sql(
    "column_name, raw_value", _UNPIVOTED_CELLS, f"{fill_blank('raw_value')} = '--'"
)

STRIPPED_CELLS = _count_by_sql(
    f"column_name, raw_value, {strip_whitespace('raw_value')} AS stripped",
    _UNPIVOTED_CELLS,
    "stripped <> raw_value",
)

LEVELS = _count_by_sql("levl_code, level", classify_applications())

COURSE_FLAGS = _count_by_sql(
    "program_code, levl_code, pres_sessional_course, summer_school",
    classify_applications(),
)

PATHWAYS = _count_by_sql("oncampus, pathway", classify_applications())

YEARS_FROM_AUGUST = _year_summary_sql("application_year")

YEARS_FROM_JULY = _year_summary_sql(
    f"substr({academic_year('application_date', 7)}, 3)"
)

RESOLVED_AGENT_CODES = _count_by_sql(
    "agency_code, assisting_code, agent_code", join_agents()
)

AGENT_CODE_SOURCES = _count_by_sql("request_id, agent_source", join_agents())

FILLED_AMOUNTS = f"""
SELECT column_name, count(*) FILTER (coalesce(amount, 0) = 0) AS zeros,
    count(*) - count(amount) AS filled
FROM (FROM (SELECT {TYPED_ID} AS student_id FROM applications)
    LEFT JOIN ({CLAMPED_FEES}) USING (student_id))
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (student_id))))
GROUP BY column_name"""

TUITION_ENTRIES = _entries(IS_TUITION)

REDUCTION_ENTRIES = f"""
SELECT *, coalesce(abs(highest), 0) AS scholarship FROM ({_entries(IS_REDUCTION)})"""

DEPOSIT_ENTRIES = _entries(IS_DEPOSIT)
