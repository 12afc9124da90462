"""DuckDB SQL equivalents of the individual pipeline steps."""

from rollbook.queries.cells_sql import (
    academic_year,
    fill_blank,
    moment,
    money,
    whole,
    to_integer_or_zero,
)

# Programme codes for pre-sessional and summer school courses.
_PRE_SESSIONAL_CODES = "4287, 4291, 8332, 8383, 8384, 8454, 8802, 8809, 8810, 8811"
_SUMMER_SCHOOL_CODES = "9541, 9544, 9546, 9547"

TYPED_ID = whole("student_id")
ZERO_FILLED_ID = to_integer_or_zero("student_id")
IS_TUITION = (
    "fee_type = 'Tuition Fees' AND sponsor_code = 'SELF' AND sponsor_desc = 'Self'"
)
IS_REDUCTION = "fee_type = 'Tuition Fees' AND sponsor_code = 'DET' AND sponsor_desc = 'Tuition Fee Reduction'"
IS_DEPOSIT = f"""fee_type = 'Pre-Sessional Fee Deposit' AND sponsor_code = 'SELF'
    AND {whole("program_code")} IN ({_PRE_SESSIONAL_CODES})"""


def classify_applications(student_id_expr: str = TYPED_ID) -> str:
    """Build SQL that casts the application columns and derives the classification labels."""
    return f"""
    SELECT *,
        {academic_year("application_date", 8)} AS application_year,
        if(program_code IN ({_PRE_SESSIONAL_CODES}), 'Y', 'N') AS pres_sessional_course,
        if(program_code IN ({_SUMMER_SCHOOL_CODES}), 'Y', 'N') AS summer_school,
        if(oncampus = 'Y', 'CEG', '') AS pathway,
        CASE levl_code WHEN 'PC' THEN 'PGT' WHEN 'PR' THEN 'PGR' ELSE levl_code END AS level
    FROM (
        SELECT * REPLACE (
            {student_id_expr} AS student_id,
            {whole("program_code")} AS program_code,
            {moment("application_date")} AS application_date,
            {moment("decision_date")} AS decision_date)
        FROM applications)"""


def select_first_agents(student_id_expr: str = TYPED_ID, scope: str = "0") -> str:
    """Build SQL for the first agent record per student and `scope` expression, e.g. `request_id`."""
    return f"""
    FROM (SELECT * REPLACE ({student_id_expr} AS student_id), {scope} AS scope FROM agents)
    QUALIFY row_number() OVER (PARTITION BY scope, student_id ORDER BY row_id) = 1"""


def _max_fees_sql(student_id_expr: str, amount_expr: str, scope: str) -> str:
    return f"""
    SELECT scope, student_id,
        max(amount) FILTER ({IS_TUITION}) AS tuition,
        coalesce(abs(max(amount) FILTER ({IS_REDUCTION})), 0) AS reduction,
        max(amount) FILTER ({IS_DEPOSIT}) AS pres_sessional_fee
    FROM (
        SELECT * REPLACE ({student_id_expr} AS student_id, {amount_expr} AS amount), {scope} AS scope
        FROM fees WHERE enrolment_status = 'EN')
    WHERE student_id IS NOT NULL
    GROUP BY ALL"""


def clamped_fees(scope: str = "0") -> str:
    """Build SQL for fee metrics per enrolled student using the current (clamped) rule."""
    return f"""
    SELECT scope, student_id, nullif(tuition, 0) AS tuition_fee,
        nullif(reduction, 0) AS scholarship,
        if(tuition > reduction, tuition - reduction, NULL)::DECIMAL(18, 2) AS commissionable_amount,
        pres_sessional_fee
    FROM ({_max_fees_sql(TYPED_ID, money("amount"), scope)})"""


def unclamped_fees(student_id_expr: str = TYPED_ID) -> str:
    """Build SQL for fee metrics per enrolled student using the legacy (unclamped) rule."""
    amount_expr = f"coalesce({money('amount')}, 0)"
    return f"""
    SELECT scope, student_id, tuition AS tuition_fee, reduction AS scholarship,
        (tuition::DECIMAL(19, 2) - reduction)::DECIMAL(19, 2) AS commissionable_amount,
        pres_sessional_fee
    FROM ({_max_fees_sql(student_id_expr, amount_expr, "0")})"""


def join_agents(student_id_expr: str = TYPED_ID, scope: str = "0") -> str:
    """Build SQL that left-joins classified applications to agent records and resolves the agent."""
    return f"""
    SELECT a.*, g.row_id AS agent_row_id,
        assisting_code, assisting_name, agent_code_post_app, post_app_agent,
        coalesce(nullif(agency_code, ''), nullif(assisting_code, '')) AS agent_code,
        CASE WHEN agency_code <> '' THEN 'Banner' WHEN assisting_code <> '' THEN 'Dynamics' END
            AS agent_source,
        coalesce(nullif(agency_name, ''), assisting_name, '') AS agent_name
    FROM (SELECT *, {scope} AS scope FROM ({classify_applications(student_id_expr)})) a
    LEFT JOIN ({select_first_agents(student_id_expr, scope)}) g
        ON a.scope = g.scope AND a.student_id IS NOT DISTINCT FROM g.student_id"""


def join_fees(applications_sql: str, fees_sql: str) -> str:
    """Build SQL that left-joins applications to fee metrics, filling missing amounts with 0."""
    return f"""
    SELECT a.*, coalesce(tuition_fee, 0) AS tuition_fee, coalesce(scholarship, 0) AS scholarship,
        coalesce(commissionable_amount, 0) AS commissionable_amount,
        coalesce(pres_sessional_fee, 0) AS pres_sessional_fee
    FROM ({applications_sql}) a LEFT JOIN ({fees_sql}) f USING (scope, student_id)"""


_RAW_FEE_CELLS = """request_id,
    student_id AS raw_student_id, program_code AS raw_program_code, amount AS raw_amount"""

TYPED_FEE_CELLS = f"""
SELECT {_RAW_FEE_CELLS}, {TYPED_ID} AS student_id, {whole("program_code")} AS program_code,
    {money("amount")} AS amount
FROM fees"""

ZERO_FILLED_FEE_CELLS = f"""
SELECT {_RAW_FEE_CELLS}, {ZERO_FILLED_ID} AS student_id,
    {to_integer_or_zero("program_code")} AS program_code, coalesce({money("amount")}, 0) AS amount
FROM fees"""

APPLICATION_DATES = f"""
SELECT row_id, application_date, decision_date, application_year AS academic_year,
    substr({academic_year("application_date", 7)}, 3) AS academic_year_short
FROM ({classify_applications()})"""

FILLED_CELLS = f"""
SELECT *, len(list_filter([agency_code, agency_name, resd_desc], lambda cell: cell = '--'))::INT
    AS blank_cells
FROM (
    SELECT row_id, {fill_blank("agency_code")} AS agency_code, {fill_blank("agency_name")} AS agency_name,
        {fill_blank("resd_desc")} AS resd_desc
    FROM applications)"""

APPLICATION_LABELS = f"""
SELECT row_id, application_year, pres_sessional_course, summer_school, pathway, level
FROM ({classify_applications()})"""

ENROLLED_COHORT = f"""
FROM (SELECT * REPLACE ({moment("application_date")} AS application_date) FROM applications)
WHERE registration_code = 'EN' AND application_date::DATE BETWEEN '2023-08-01' AND '2024-07-31'"""

REPORT_LINES = """
SELECT request_id, row_id, row_number() OVER (PARTITION BY request_id ORDER BY row_id) AS line_no
FROM applications"""

FIRST_AGENT_RECORDS = f"""
SELECT row_id, student_id, request_id, assisting_code, assisting_name, agent_code_post_app,
    post_app_agent
FROM ({select_first_agents()})"""

APPLICATIONS_JOIN_FIRST_AGENT_RECORD = f"""
SELECT row_id, student_id, agency_code, agency_name, agent_row_id, assisting_code, assisting_name,
    agent_code_post_app, post_app_agent
FROM ({join_agents()})"""

RESOLVED_AGENTS = f"""
SELECT row_id, student_id, agent_code, agent_source, agent_name, agent_code_post_app, post_app_agent
FROM ({join_agents()})"""

APPLICATIONS_WITH_AGENTS = f"""
SELECT a.* EXCLUDE (agency_code, agency_name) REPLACE (r.student_id AS student_id),
    agent_code_post_app, post_app_agent, agent_code, agent_source, agent_name
FROM applications a JOIN ({RESOLVED_AGENTS}) r USING (row_id)"""

AGENT_LED_APPLICATIONS = f"""
SELECT agent_code, agent_source, agent_name, student_id,
    * EXCLUDE (agent_code, agent_source, agent_name, student_id)
FROM ({APPLICATIONS_WITH_AGENTS})"""

APPLICATIONS_JOIN_ALL_AGENT_RECORDS = f"""
SELECT request_id, student_id, a.row_id, g.row_id AS agent_row_id, assisting_code, assisting_name,
    agent_code_post_app, post_app_agent
FROM (SELECT * REPLACE ({TYPED_ID} AS student_id) FROM applications) a
LEFT JOIN (SELECT * REPLACE ({TYPED_ID} AS student_id) FROM agents) g
    USING (request_id, student_id)"""

CLAMPED_FEES = f"SELECT * EXCLUDE (scope) FROM ({clamped_fees()})"

UNCLAMPED_FEES = f"SELECT * EXCLUDE (scope) FROM ({unclamped_fees()})"

_APPLICATION_KEYS = (
    f"SELECT row_id, {TYPED_ID} AS student_id, 0 AS scope FROM applications"
)

APPLICATION_AMOUNTS = (
    f"SELECT * EXCLUDE (scope) FROM ({join_fees(_APPLICATION_KEYS, clamped_fees())})"
)

DEDUCTION_ENTRIES = """
SELECT * FROM fees
WHERE transaction_type = 'T' AND sponsor_code = 'DET' AND enrolment_status = 'EN'"""

NET_FEES = f"""
SELECT student_id, max(amount) AS tuition_fees,
    coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS fees_deductions,
    (tuition_fees + fees_deductions)::DECIMAL(28, 2) AS net_amount
FROM (SELECT student_id, {money("amount")} AS amount FROM ({DEDUCTION_ENTRIES}))
WHERE student_id IS NOT NULL
GROUP BY student_id"""
