"""DuckDB reference queries for the commission, agency and admissions metrics."""

from rollbook.queries.cells_sql import fill_blank, money, name, whole
from rollbook.queries.reports_sql import CURRENT_REPORT
from rollbook.queries.steps_sql import TYPED_ID, classify_applications

_REPORT = f"""
SELECT r.*, registration_code FROM ({CURRENT_REPORT}) r JOIN applications USING (row_id)"""

CREDITED_STUDENTS = f"""
SELECT * FROM ({_REPORT}) WHERE registration_code = 'EN' AND applicant_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY applicant_no ORDER BY row_id) = 1"""

_INCOME_AGGREGATES = """count(*) AS students,
    sum(commissionable_amount)::DECIMAL(28, 2) AS commissionable_total"""

COMMISSION_STATEMENT = f"""
SELECT agent_code, coalesce(application_year, '--') AS application_year,
    coalesce(first(agent_name ORDER BY uses DESC, agent_name) FILTER (agent_name <> '--'), '--')
        AS agent_name,
    count(*) AS students, sum(tuition_fee)::DECIMAL(28, 2) AS tuition_total,
    sum(scholarship)::DECIMAL(28, 2) AS scholarship_total,
    sum(commissionable_amount)::DECIMAL(28, 2) AS commissionable_total,
    sum(pres_sessional_fee)::DECIMAL(28, 2) AS pres_sessional_total
FROM (
    SELECT *, count(*) OVER (PARTITION BY agent_code, application_year, agent_name) AS uses
    FROM ({CREDITED_STUDENTS}))
GROUP BY 1, 2"""

# Each month is fully recomputed from all rows received by the end of that month.
MONTH_END_CLOSES = f"""
WITH
    months AS (
        SELECT month_start, month_start + INTERVAL 1 MONTH AS closed_at,
            row_number() OVER (ORDER BY month_start) AS month_no
        FROM (
            SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start
            FROM (
                SELECT received_at FROM applications UNION SELECT received_at FROM agents
                UNION SELECT received_at FROM fees)
            WHERE received_at IS NOT NULL)),
    enrolled AS (
        SELECT month_no, id, first(agency_code ORDER BY row_id) AS own_code
        FROM (SELECT {TYPED_ID} AS id, * FROM applications) JOIN months ON received_at < closed_at
        WHERE registration_code = 'EN' AND id IS NOT NULL GROUP BY ALL),
    recorded AS (
        SELECT month_no, id, first(assisting_code ORDER BY row_id) AS record_code
        FROM (SELECT {TYPED_ID} AS id, * FROM agents) JOIN months ON received_at < closed_at
        GROUP BY ALL),
    billed AS (
        SELECT month_no, id,
            max(value) FILTER (sponsor_code = 'SELF' AND sponsor_desc = 'Self') AS tuition,
            max(value) FILTER (sponsor_code = 'DET' AND sponsor_desc = 'Tuition Fee Reduction')
                AS reduction
        FROM (SELECT {TYPED_ID} AS id, {money("amount")} AS value, * FROM fees)
        JOIN months ON received_at < closed_at
        WHERE enrolment_status = 'EN' AND fee_type = 'Tuition Fees' GROUP BY ALL),
    credits AS (
        SELECT month_no, id, {fill_blank("coalesce(nullif(own_code, ''), record_code)")} AS agent_code,
            greatest(tuition::DECIMAL(28, 2) - coalesce(abs(reduction), 0), 0) AS credit
        FROM enrolled
        LEFT JOIN recorded USING (month_no, id) LEFT JOIN billed USING (month_no, id)),
    changes AS (
        SELECT month_no, agent_code, coalesce(credit, 0) AS credit,
            coalesce(credit, 0) - coalesce(earlier, 0) AS change
        FROM credits FULL JOIN (
            SELECT month_no + 1 AS month_no, id, agent_code, credit AS earlier FROM credits)
        USING (month_no, id, agent_code))
SELECT month_start, agent_code, count(*) FILTER (change <> 0) AS students_changed,
    sum(greatest(change, 0))::DECIMAL(28, 2) AS accrued,
    sum(greatest(-change, 0))::DECIMAL(28, 2) AS clawed_back, sum(credit)::DECIMAL(28, 2) AS balance
FROM changes JOIN months USING (month_no) GROUP BY ALL HAVING students_changed > 0"""

YEAR_ON_YEAR = f"""
WITH years AS (
    SELECT agent_code, application_year, left(application_year, 4)::INT AS start, {_INCOME_AGGREGATES}
    FROM ({CREDITED_STUDENTS}) WHERE agent_code <> '--' AND application_year IS NOT NULL
    GROUP BY 1, 2)
SELECT y.* EXCLUDE (start), coalesce(p.students, 0) AS previous_students,
    coalesce(p.commissionable_total, 0) AS previous_total,
    (y.commissionable_total - previous_total)::DOUBLE / nullif(previous_total, 0) AS growth,
    (sum(y.commissionable_total) OVER (PARTITION BY y.agent_code ORDER BY y.start))::DECIMAL(28, 2)
        AS running_total
FROM years y LEFT JOIN years p ON y.agent_code = p.agent_code AND y.start = p.start + 1"""

TOP_AGENTS_BY_COUNTRY = f"""
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY commissionable_total DESC, agent_code))::INT
        AS place,
    agent_code, students, commissionable_total,
    commissionable_total::DOUBLE / nullif(sum(commissionable_total) OVER (PARTITION BY country), 0)
        AS share
FROM (
    SELECT {fill_blank("country_of_domicile")} AS country, agent_code, {_INCOME_AGGREGATES}
    FROM ({CREDITED_STUDENTS}) WHERE agent_code <> '--' GROUP BY 1, 2)
QUALIFY place <= 5"""

AGENT_HANDOVERS = f"""
SELECT agent_code AS from_code, {fill_blank("agent_code_post_app")} AS to_code, {_INCOME_AGGREGATES}
FROM ({CREDITED_STUDENTS}) WHERE to_code NOT IN ('--', agent_code)
GROUP BY 1, 2"""

CONTESTED_STUDENTS = f"""
SELECT applicant_no, count(*) AS claims, count(DISTINCT agent_code) AS agencies,
    arg_min(agent_code, row_id) AS first_agent_code, commissionable_amount,
    (commissionable_amount * (agencies - 1))::DECIMAL(28, 2) AS excess_amount
FROM ({CURRENT_REPORT})
WHERE applicant_no IS NOT NULL AND agent_code <> '--' AND commissionable_amount > 0
GROUP BY applicant_no, commissionable_amount
HAVING agencies > 1"""

PAYMENT_COVERAGE = f"""
WITH payments AS (
    SELECT {TYPED_ID} AS id, request_id, -sum({money("amount")}) AS paid
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM fees)
    WHERE enrolment_status = 'EN' AND transaction_type = 'P' GROUP BY 1, 2)
SELECT agent_code, count(*) AS students, count(*) FILTER (paid >= due) AS paid_in_full,
    count(*) FILTER (paid = 0) AS paid_nothing, sum(due)::DECIMAL(28, 2) AS commissionable_total,
    sum(least(paid, due))::DECIMAL(28, 2) AS covered_total
FROM (
    SELECT agent_code, commissionable_amount AS due,
        (SELECT coalesce(max(paid), 0) FROM payments WHERE id = applicant_no AND paid > 0) AS paid
    FROM ({CREDITED_STUDENTS}) WHERE agent_code <> '--' AND commissionable_amount > 0)
GROUP BY agent_code"""

_AGENCY_CODE_NAMES = f"""
SELECT nullif({fill_blank("code")}, '--') AS code, {name("agency")} AS agency
FROM (
    SELECT agency_code AS code, agency_name AS agency FROM applications
    UNION ALL SELECT assisting_code, assisting_name FROM agents
    UNION ALL SELECT agent_code_post_app, post_app_agent FROM agents)"""

ALIAS_GROUPS = f"""
WITH RECURSIVE
    pairs AS (SELECT DISTINCT * FROM ({_AGENCY_CODE_NAMES}) WHERE code IS NOT NULL),
    reached(code, origin) AS (
        SELECT code, code FROM pairs
        UNION
        SELECT b.code, origin FROM reached JOIN pairs a USING (code) JOIN pairs b USING (agency))
SELECT code AS agent_code, min(origin) AS group_code,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY code"""

INCOME_BY_GROUP = f"""
SELECT group_code, count(DISTINCT agent_code) AS codes_used, {_INCOME_AGGREGATES}
FROM ({CREDITED_STUDENTS}) JOIN ({ALIAS_GROUPS}) USING (agent_code)
GROUP BY group_code"""

ENROLMENT_ROLLUP = f"""
SELECT (3 - bit_count(grouping(y, f, l)))::INT AS depth, coalesce(y, 'ALL') AS application_year,
    coalesce(f, 'ALL') AS faculty, coalesce(l, 'ALL') AS level, count(*) AS applications,
    count(DISTINCT applicant_no) AS applicants,
    count(*) FILTER (registration_code = 'EN') AS enrolled,
    count(*) FILTER (agent_code <> '--') AS with_agent,
    count(*) FILTER (pres_sessional_course = 'Y') AS pres_sessional,
    count(*) FILTER (summer_school = 'Y') AS summer_school,
    count(*) FILTER (pathway = 'CEG') AS pathway
FROM (
    SELECT *, {fill_blank("application_year")} AS y, {fill_blank("faculty")} AS f, {fill_blank("level")} AS l
    FROM ({_REPORT}))
GROUP BY ROLLUP (y, f, l)
HAVING count(*) > 0"""

DECISION_TURNAROUND = f"""
SELECT application_year, faculty, undecided, backdated, coalesce(len(waits), 0) AS decided,
    list_avg(waits) AS mean_days, waits[(len(waits) + 1) // 2]::INT AS median_days,
    waits[(9 * len(waits) + 9) // 10]::INT AS p90_days
FROM (
    SELECT application_year, {fill_blank("faculty")} AS faculty,
        count(*) FILTER (wait IS NULL) AS undecided, count(*) FILTER (wait < 0) AS backdated,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS waits
    FROM (SELECT *, decision_date::DATE - application_date::DATE AS wait FROM ({classify_applications()}))
    WHERE application_date IS NOT NULL
    GROUP BY 1, 2)"""

_UNREVERSED_FEES = f"""
SELECT * EXCLUDE (typed, entry) FROM (
    SELECT *, {money("amount")} AS typed,
        row(request_id, {TYPED_ID}, fee_type, sponsor_code, sponsor_desc, {whole("program_code")},
            abs(typed)) AS entry
    FROM main.fees WHERE enrolment_status = 'EN')
QUALIFY row_number() OVER (PARTITION BY entry, typed) > least(
    count(*) FILTER (typed > 0) OVER (PARTITION BY entry),
    count(*) FILTER (typed < 0) OVER (PARTITION BY entry))"""

INCOME_AFTER_REVERSALS = f"""
SELECT r.agent_code, count(*) AS students,
    count(*) FILTER (r.commissionable_amount <> s.commissionable_amount) AS students_affected,
    sum(r.commissionable_amount)::DECIMAL(28, 2) AS reported_total,
    sum(s.commissionable_amount)::DECIMAL(28, 2) AS standing_total
FROM ({CREDITED_STUDENTS}) r
JOIN (WITH fees AS ({_UNREVERSED_FEES}) {CREDITED_STUDENTS}) s USING (applicant_no) GROUP BY 1"""
