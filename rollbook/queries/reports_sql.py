"""DuckDB SQL equivalents of the report queries."""

from rollbook.queries.cells_sql import fill_blank, moment, money, whole
from rollbook.queries.steps_sql import (
    NET_FEES,
    TYPED_ID,
    ZERO_FILLED_ID,
    clamped_fees,
    select_first_agents,
    unclamped_fees,
    join_agents,
    join_fees,
)

_STATUS_COLUMNS = """decision, decision_description, decision_date, ests_code, ests_desc,
    last_institution_code"""
_AMOUNT_COLUMNS = "tuition_fee, scholarship, commissionable_amount, pres_sessional_fee"
_DERIVED_COLUMNS = f"""application_year, pres_sessional_course, summer_school, pathway,
    agent_code_post_app, post_app_agent, {_AMOUNT_COLUMNS}"""
_PLACEHOLDER_COLUMNS = """'--' AS forename, '--' AS middle_names, '--' AS surname, '--' AS pathway_1,
    '--' AS pathway_2, '--' AS school_name, '--' AS enquiry_detail"""
KEY_METRIC_COLUMNS = (
    f"applicant_no, agent_code, agent_name, application_year, level, {_AMOUNT_COLUMNS}"
)


def _current_report_sql(scope: str) -> str:
    return f"""
    SELECT row_id, {fill_blank("agent_code")} AS agent_code, '--' AS agent_source,
        {fill_blank("agent_name")} AS agent_name, student_id AS applicant_no, application_date,
        entry_term, faculty, coalesce(program_code::VARCHAR, program_description) AS programme_name,
        oncampus AS mode, {_STATUS_COLUMNS}, {_DERIVED_COLUMNS}, {_PLACEHOLDER_COLUMNS},
        domicile_desc AS country_of_domicile, {fill_blank("resd_desc")} AS residency_description, level
    FROM ({join_fees(join_agents(scope=scope), clamped_fees(scope))})"""


CURRENT_REPORT = _current_report_sql("0")

PREVIOUS_REPORT = f"""
SELECT row_id, agent_code, NULL::VARCHAR AS agent_source, agent_name, student_id AS applicant_no,
    application_date, entry_term, residence_description AS residency_description, faculty,
    program_code AS programme_name, program_description AS programme_description, oncampus AS mode,
    {_STATUS_COLUMNS}, {_DERIVED_COLUMNS}, {_PLACEHOLDER_COLUMNS}, domicile_desc AS country_of_domicile, level
FROM ({join_fees(join_agents(), clamped_fees())})"""

LIBRARY_REPORT = f"""
SELECT row_id, agent_code, NULL::VARCHAR AS agent_source, agent_name, student_id, application_date,
    entry_term, domicile_desc, residence_description, levl_code, faculty, program_code,
    program_description, oncampus, {_STATUS_COLUMNS}, {_DERIVED_COLUMNS}, {_PLACEHOLDER_COLUMNS},
    domicile_desc AS country_of_domicile, level
FROM ({join_fees(join_agents(ZERO_FILLED_ID), unclamped_fees())})"""

RENAMED_LIBRARY_REPORT = f"""
SELECT * EXCLUDE (domicile_desc) RENAME (
    student_id AS applicant_no, residence_description AS residency_description,
    program_code AS programme_name, program_description AS programme_description, oncampus AS mode)
FROM ({LIBRARY_REPORT})"""

COHORT_REPORT = f"""
SELECT row_id, agent_code, agent_source, agent_name, student_id, registration_code,
    application_date, entry_term, domicile_desc, residence_description, level, faculty,
    program_code, program_description, oncampus, decision, decision_description, {_DERIVED_COLUMNS}
FROM ({join_fees(join_agents(ZERO_FILLED_ID), unclamped_fees(ZERO_FILLED_ID))})
WHERE registration_code = 'EN' AND application_year = '2023-24'"""

NET_REPORT = f"""
SELECT a.*, '23-24' AS application_year,
    assisting_code, assisting_name, agent_code_post_app, post_app_agent,
    coalesce(tuition_fees, 0) AS tuition_fees, coalesce(fees_deductions, 0) AS fees_deductions,
    coalesce(net_amount, 0) AS net_amount
FROM (SELECT * REPLACE ({moment("application_date")} AS application_date) FROM applications) a
LEFT JOIN ({select_first_agents("student_id")}) g ON a.student_id IS NOT DISTINCT FROM g.student_id
LEFT JOIN ({NET_FEES}) f ON a.student_id = f.student_id
WHERE registration_code = 'EN' AND application_date::DATE BETWEEN '2023-07-01' AND '2024-06-30'"""

NET_REPORT_SUMMARY = f"""
SELECT count(*) AS total_rows, min(application_date)::DATE AS first_application,
    max(application_date)::DATE AS last_application, count(assisting_code) AS rows_with_agent,
    count(*) FILTER (tuition_fees > 0) AS rows_with_fees
FROM ({NET_REPORT})"""

DETAIL_REPORT = f"""
SELECT a.request_id, a.row_id, agency_code AS agent_code_x, agency_name AS agent_name_x,
    {whole("a.program_code")} AS program_code, program_description, a.student_id, faculty,
    levl_code, application_date, assisting_code AS agent_code_y, assisting_name AS agent_name_y,
    transaction_type, sponsor_code, enrolment_status, amount
FROM (SELECT * REPLACE ({ZERO_FILLED_ID} AS student_id) FROM applications) a
LEFT JOIN ({select_first_agents(ZERO_FILLED_ID, "request_id")}) g USING (request_id, student_id)
LEFT JOIN (
    SELECT * REPLACE ({ZERO_FILLED_ID} AS student_id, coalesce({money("amount")}, 0) AS amount)
    FROM fees WHERE enrolment_status = 'EN') f USING (request_id, student_id)"""

FEE_LEDGER = f"""
SELECT row_id, a.student_id, entry_term, f.request_id AS fee_request_id, transaction_type, fee_type,
    sponsor_code, {money("amount")} AS amount
FROM (SELECT * REPLACE ({TYPED_ID} AS student_id) FROM applications) a
LEFT JOIN (
    SELECT * REPLACE (nullif({TYPED_ID}, 0) AS student_id) FROM fees WHERE enrolment_status = 'EN'
) f USING (student_id)"""

STAGE_COUNTS = f"""
WITH enrolled AS (SELECT {TYPED_ID} AS student_id FROM fees WHERE enrolment_status = 'EN')
SELECT 'applications_loaded' AS stage, count(*) AS row_count FROM applications
UNION ALL SELECT 'agents_deduplicated', count(*) FROM ({select_first_agents()})
UNION ALL SELECT 'fees_enrolled', count(*) FROM enrolled
UNION ALL SELECT 'fee_students', count(DISTINCT student_id) FROM enrolled
UNION ALL SELECT 'report_rows', count(*) FROM ({CURRENT_REPORT})"""

REQUEST_REPORTS = f"""
SELECT row_id, request_id, coalesce(uni_id, '') AS uni_id, coalesce(intake_id, '') AS intake_id,
    coalesce(bi_log_hint, '') AS bi_log_hint, coalesce(requested_by, '') AS requested_by,
    r.* EXCLUDE (row_id)
FROM ({_current_report_sql("request_id")}) r
JOIN (SELECT row_id, request_id FROM applications) USING (row_id)
LEFT JOIN report_requests USING (request_id)"""

AGENT_COMPLETENESS = f"""
SELECT request_id, column_name, count(*) AS total_rows, count(*) FILTER (cell <> '') AS populated,
    count(*) FILTER (cell NOT IN ('', '--')) AS non_blank,
    100 * populated / total_rows AS populated_percent,
    100 * non_blank / total_rows AS non_blank_percent
FROM (SELECT request_id, agent_code, agent_source, agent_name FROM ({REQUEST_REPORTS}))
UNPIVOT (cell FOR column_name IN (agent_code, agent_source, agent_name))
GROUP BY request_id, column_name"""

_RANKED_SUBMISSIONS = """
SELECT request_id, count(*) OVER (PARTITION BY uni_id, intake_id) AS sendings,
    row_number() OVER (PARTITION BY uni_id, intake_id ORDER BY requested_at DESC, request_id DESC)
        AS recency
FROM report_requests
WHERE uni_id <> '' AND intake_id <> '' AND request_id IN (SELECT request_id FROM applications)"""

LATEST_INTAKE_REPORTS = f"""
SELECT row_id, uni_id, intake_id, request_id, {KEY_METRIC_COLUMNS}
FROM ({REQUEST_REPORTS}) JOIN ({_RANKED_SUBMISSIONS}) USING (request_id)
WHERE recency = 1"""

BACKLOG_STATUS = f"""
SELECT request_id, if(count(row_id) > 0, 'published', 'empty') AS status,
    count(row_id) AS report_rows, count(*) FILTER (agent_code <> '--') AS rows_with_agent,
    coalesce(sum(commissionable_amount), 0)::DECIMAL(28, 2) AS commissionable_total
FROM report_requests LEFT JOIN ({REQUEST_REPORTS}) USING (request_id)
GROUP BY request_id"""

INTAKE_CHANGES = f"""
WITH students AS (
    FROM ({REQUEST_REPORTS}) JOIN ({_RANKED_SUBMISSIONS}) USING (request_id)
    WHERE sendings > 1 AND applicant_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, applicant_no ORDER BY row_id) = 1)
SELECT uni_id, intake_id, applicant_no,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.agent_code AS old_agent_code, n.agent_code AS new_agent_code,
    o.commissionable_amount AS old_amount, n.commissionable_amount AS new_amount
FROM (FROM students WHERE recency = 2) o
FULL JOIN (FROM students WHERE recency = 1) n USING (uni_id, intake_id, applicant_no)
WHERE o.agent_code IS DISTINCT FROM n.agent_code
    OR o.commissionable_amount IS DISTINCT FROM n.commissionable_amount"""

RESUBMITTED_INTAKE_REPORTS = f"""
FROM ({REQUEST_REPORTS})
SEMI JOIN (
    SELECT uni_id, intake_id FROM report_requests WHERE uni_id <> '' AND intake_id <> ''
    GROUP BY ALL HAVING count(*) > 1) USING (uni_id, intake_id)"""
