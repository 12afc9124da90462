"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from rollbook.queries.cells_sql import fill_blank, money
from rollbook.queries.reports_sql import CURRENT_REPORT, KEY_METRIC_COLUMNS
from rollbook.queries.steps_sql import (
    CLAMPED_FEES,
    FIRST_AGENT_RECORDS,
    TYPED_ID,
    classify_applications,
)

FEE_METRICS = f"""
SELECT * FROM ({CLAMPED_FEES})
JOIN (
    SELECT {TYPED_ID} AS student_id, count(*) AS fee_rows, max(received_at) AS last_received_at
    FROM fees WHERE enrolment_status = 'EN' GROUP BY 1) USING (student_id)"""

AGENT_LOOKUP = f"""
SELECT g.* EXCLUDE (request_id), rows_seen
FROM ({FIRST_AGENT_RECORDS}) g
JOIN (SELECT {TYPED_ID} AS id, count(*) AS rows_seen FROM agents GROUP BY 1)
    ON student_id IS NOT DISTINCT FROM id"""

WEEKLY_APPLICATIONS = f"""
SELECT date_trunc('week', application_date)::DATE AS week_start, {fill_blank("level")} AS level,
    count(*) AS applications, count(*) FILTER (registration_code = 'EN') AS enrolled,
    count(*) FILTER ({fill_blank("agency_code")} <> '--') AS with_agency
FROM ({classify_applications()}) WHERE application_date IS NOT NULL
GROUP BY 1, 2"""

LOAD_QUALITY = f"""
SELECT received_at::DATE AS received_day, coalesce(uni_id, '') AS uni_id, count(*) AS fee_rows,
    count(*) - count({TYPED_ID}) AS unusable_ids,
    count(*) - count({money("amount")}) AS unusable_amounts,
    count(*) FILTER (received_at > requested_at + INTERVAL 24 HOURS) AS late_rows
FROM fees LEFT JOIN report_requests USING (request_id)
GROUP BY 1, 2"""

REPORT_METRICS = f"SELECT row_id, {KEY_METRIC_COLUMNS} FROM ({CURRENT_REPORT})"
