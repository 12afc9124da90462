"""DuckDB SQL reference queries for date format inference."""

import re

FORMATS = {
    "MM/dd/yyyy": "%m/%d/%Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyy-MM-dd HH:mm": "%Y-%m-%d %H:%M",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
}

DATE_CELLS = """
SELECT row_id, 'application_date' AS column_name, request_id, application_date AS cell
FROM applications
UNION ALL SELECT row_id, 'decision_date', request_id, decision_date FROM applications"""


def _parse_date_sql(date_format: str) -> str:
    pattern = re.sub("[A-Za-z]", "[0-9]", date_format)
    parsed = f"try_strptime(trim(cell, ' '), '{FORMATS[date_format]}')"
    return (
        f"CASE WHEN regexp_full_match(cell, ' *{pattern} *') AND year({parsed}) BETWEEN 1678 AND 2261"
        f" THEN {parsed} END"
    )


def compare_date_rules(cells_sql: str) -> str:
    """Add each inference rule's format and parsed value to rows with the `DATE_CELLS` schema."""
    candidates_sql = " UNION ALL ".join(
        f"SELECT *, {priority} AS place, '{date_format}' AS format, {_parse_date_sql(date_format)} AS moment FROM cells"
        for priority, date_format in enumerate(FORMATS)
    )
    return f"""
    WITH cells AS ({cells_sql}),
    readings AS (FROM ({candidates_sql}) WHERE moment IS NOT NULL),
    own AS (
        SELECT row_id, column_name,
            arg_min(format, place) AS format, arg_min(moment, place) AS moment
        FROM readings GROUP BY ALL),
    firsts AS (
        SELECT request_id, column_name, format AS first_format
        FROM (SELECT request_id, column_name, min(row_id) AS row_id
            FROM cells WHERE cell <> '' GROUP BY ALL)
        JOIN own USING (row_id, column_name)),
    bests AS (
        SELECT request_id, column_name, first(format ORDER BY n DESC, place) AS best_format
        FROM (SELECT request_id, column_name, format, place, count(*) AS n
            FROM readings GROUP BY ALL)
        GROUP BY ALL),
    chosen AS (
        FROM cells LEFT JOIN firsts USING (request_id, column_name)
        LEFT JOIN bests USING (request_id, column_name))
    SELECT c.row_id, c.column_name, c.request_id, c.cell,
        first_format, if(first_format IS NULL, own.moment, f.moment) AS first_value,
        best_format, b.moment AS best_value
    FROM chosen c
    LEFT JOIN own ON (own.row_id, own.column_name) = (c.row_id, c.column_name)
    LEFT JOIN readings f
        ON f.row_id = c.row_id AND f.column_name = c.column_name AND f.format = first_format
    LEFT JOIN readings b
        ON b.row_id = c.row_id AND b.column_name = c.column_name AND b.format = best_format"""


UPLOAD_DATE_FORMATS = f"""
SELECT request_id, column_name, first_format, best_format,
    count(nullif(cell, '')) AS cells, count(first_value) AS read_by_first,
    count(best_value) AS read_by_best,
    count(*) FILTER (first_value <> best_value) AS read_differently
FROM ({compare_date_rules(DATE_CELLS)}) GROUP BY ALL"""
