"""DuckDB SQL reference queries for data quality profiles and audits."""

from rollbook.queries.cells_sql import fill_blank, moment, money, whole
from rollbook.queries.steps_sql import (
    CLAMPED_FEES,
    IS_REDUCTION,
    IS_TUITION,
    TYPED_ID,
    UNCLAMPED_FEES,
    join_agents,
)
from rollbook.schemas import CELLS

_COLUMN_PARSERS = {
    "student_id": whole,
    "program_code": whole,
    "amount": money,
    "application_date": moment,
    "decision_date": moment,
}
_COLUMNS = [(table, column) for table, columns in CELLS.items() for column in columns]


def _column_profile_sql(table: str, column: str) -> str:
    parser = _COLUMN_PARSERS.get(column)
    numeric_expr = "cell" if parser in (whole, money) else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
        min({numeric_expr})::DECIMAL(21, 2) AS min_value, max({numeric_expr})::DECIMAL(21, 2) AS max_value,
        CASE WHEN {parser is not whole} OR min_value IS NULL THEN NULL
            WHEN min_value > -128 AND max_value < 127 THEN 8
            WHEN min_value > -32768 AND max_value < 32767 THEN 16
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 32
            ELSE 64 END AS integer_bits,
        if({parser is None}, distinct_values < total_rows / 2, NULL) AS low_cardinality
    FROM (SELECT {parser(column) if parser else column} AS cell FROM {table})"""


def _bad_cells_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, request_id, {column} AS raw_value,
        count(*) AS cells
    FROM {table} WHERE {fill_blank(column)} <> '--' AND {_COLUMN_PARSERS[column](column)} IS NULL
    GROUP BY request_id, {column}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column) for table, column in _COLUMNS
)

BAD_CELL_COUNTS = " UNION ALL ".join(
    _bad_cells_sql(table, column)
    for table, column in _COLUMNS
    if column in _COLUMN_PARSERS
)

STUDENT_RECONCILIATION = f"""
SELECT id AS student_id, coalesce(a.n, 0) AS application_rows, coalesce(g.n, 0) AS agent_rows,
    coalesce(f.n, 0) AS fee_rows,
    CASE WHEN a.n IS NULL THEN 'no_application'
        WHEN registered AND billed IS NOT TRUE THEN 'registered_not_billed'
        WHEN billed AND registered IS NOT TRUE THEN 'billed_not_registered'
        ELSE 'consistent' END AS finding
FROM (
    SELECT {TYPED_ID} AS id, count(*) AS n, bool_or(registration_code = 'EN') AS registered
    FROM applications GROUP BY 1) a
FULL JOIN (SELECT {TYPED_ID} AS id, count(*) AS n FROM agents GROUP BY 1) g USING (id)
FULL JOIN (
    SELECT {TYPED_ID} AS id, count(*) AS n, bool_or(enrolment_status = 'EN') AS billed
    FROM fees GROUP BY 1) f USING (id)
WHERE id IS NOT NULL"""

DUPLICATE_FEE_ENTRIES = f"""
SELECT *, ({money("amount")} * (copies - 1))::DECIMAL(28, 2) AS surplus_amount
FROM (SELECT request_id, {", ".join(CELLS["fees"])}, count(*) AS copies FROM fees GROUP BY ALL)
WHERE copies > 1"""

DUPLICATE_APPLICATIONS = f"""
SELECT row_id, request_id, min(row_id) OVER alike AS original_row_id, count(*) OVER alike AS copies
FROM applications
WINDOW alike AS (PARTITION BY request_id, {", ".join(CELLS["applications"])})
QUALIFY row_id > original_row_id"""

RECOVERABLE_IDS = f"""
WITH ids AS (
    SELECT *, {TYPED_ID} AS typed, regexp_extract_all(student_id, '[0-9]{{8,}}') AS numbers
    FROM ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, student_id FROM {t}" for t in CELLS)}))
SELECT table_name, student_id AS raw_value, count(*) AS cells,
    TRY_CAST(numbers[1] AS BIGINT) AS student_id
FROM ids
WHERE typed IS NULL AND len(numbers) = 1 AND student_id NOT LIKE '%.%'
    AND TRY_CAST(numbers[1] AS BIGINT) IN (SELECT typed FROM ids)
GROUP BY 1, 2, 4"""

DISCARDED_AGENT_CODES = f"""
SELECT student_id, kept_row_id, kept_code, records - 1 AS dropped_rows,
    count(DISTINCT code) AS lost_codes, arg_max(code, row_id) AS latest_lost_code
FROM (
    SELECT *, first_value(row_id) OVER student AS kept_row_id,
        first_value(code) OVER student AS kept_code,
        count(*) OVER (PARTITION BY student_id) AS records
    FROM (
        SELECT row_id, {TYPED_ID} AS student_id, nullif({fill_blank("assisting_code")}, '--') AS code
        FROM agents)
    WINDOW student AS (PARTITION BY student_id ORDER BY row_id))
WHERE student_id IS NOT NULL AND code IS NOT NULL AND code IS DISTINCT FROM kept_code
GROUP BY ALL"""

AGENT_CONFLICTS = f"""
SELECT row_id, student_id,
    CASE WHEN student_id IS NULL AND coalesce(agency_code, '') = '' THEN 'null_id_match'
        WHEN agency_code <> '' AND {fill_blank("agency_code")} = '--' THEN 'blocked_fallback'
        WHEN {fill_blank("agency_code")} NOT IN ('--', {fill_blank("assisting_code")}) THEN 'different_code'
        WHEN assisting_name <> ''
            AND (coalesce(agency_code, '') = '') <> (coalesce(agency_name, '') = '')
            THEN 'mixed_sources' END AS "conflict",
    agency_code, assisting_code
FROM ({join_agents()})
WHERE {fill_blank("assisting_code")} <> '--' AND "conflict" IS NOT NULL"""

FEE_RULE_DIFFERENCES = f"""
SELECT student_id, coalesce(c.commissionable_amount, 0) AS clamped_amount,
    coalesce(u.commissionable_amount, 0) AS unclamped_amount,
    greatest(coalesce(c.tuition_fee, 0)::DECIMAL(20, 2) - coalesce(deepest, 0), 0)::DECIMAL(18, 2)
        AS largest_reduction_amount,
    (greatest(clamped_amount, unclamped_amount, largest_reduction_amount)
        - least(clamped_amount, unclamped_amount, largest_reduction_amount))::DECIMAL(28, 2)
        AS spread
FROM ({CLAMPED_FEES}) c JOIN ({UNCLAMPED_FEES}) u USING (student_id)
LEFT JOIN (
    SELECT {TYPED_ID} AS student_id, max(abs({money("amount")})) AS deepest
    FROM fees WHERE enrolment_status = 'EN' AND {IS_REDUCTION} GROUP BY 1) USING (student_id)
WHERE spread > 0"""


def _commission_sql(condition: str) -> str:
    tuition = f"coalesce(max(amount) FILTER ({IS_TUITION} AND {condition}), 0)::DECIMAL(20, 2)"
    reduction = f"coalesce(abs(max(amount) FILTER ({IS_REDUCTION} AND {condition})), 0)"
    return f"greatest({tuition} - {reduction}, 0)::DECIMAL(18, 2)"


OVERSTATED_COMMISSION = f"""
SELECT request_id, student_id, (sum(cancelled) FILTER (amount > 0))::BIGINT AS pairs,
    (sum(cancelled * amount::DECIMAL(19, 2)) FILTER (amount > 0))::DECIMAL(28, 2) AS reversed_total,
    {_commission_sql("true")} AS reported_amount, {_commission_sql("n > cancelled")} AS standing_amount,
    reported_amount::DECIMAL(19, 2) - standing_amount AS overstated_amount
FROM (
    SELECT *, if(count(*) OVER signs = 2, min(n) OVER signs, 0) AS cancelled
    FROM (
        SELECT request_id, {TYPED_ID} AS student_id, fee_type, sponsor_code, sponsor_desc,
            {whole("program_code")} AS program_code, {money("amount")} AS amount, count(*) AS n
        FROM fees WHERE enrolment_status = 'EN' GROUP BY 1, 2, 3, 4, 5, 6, 7)
    WHERE student_id IS NOT NULL
    WINDOW signs AS (PARTITION BY
        request_id, student_id, fee_type, sponsor_code, sponsor_desc, program_code, abs(amount)))
GROUP BY request_id, student_id HAVING pairs > 0"""
