"""DuckDB SQL reference queries for bundle validation and text merges."""

from rollbook.queries.cells_sql import strip_whitespace

DECODED_FILES = r"""
SELECT bundle_id, file_no, file_name,
    CASE WHEN cleaned IS NULL THEN 'missing' WHEN bytes IS NULL THEN 'bad_base64'
        WHEN text IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status,
    text AS content, strlen(text) AS byte_size
FROM (
    SELECT DISTINCT bundle_id, file_no, file_name,
        regexp_replace(payload, '[^A-Za-z0-9+/=[:^ascii:]]', '', 'g') AS cleaned,
        CASE WHEN regexp_full_match(cleaned, '[A-Za-z0-9+/]*={0,2}') AND length(cleaned) % 4 = 0
            THEN try(from_base64(cleaned)) END AS bytes,
        try(decode(bytes)) AS text
    FROM bundle_files)"""

BUNDLE_VALIDATION_RESULTS = f"""
SELECT bundle_id, count(file_no) AS file_count,
    CASE WHEN file_count <> 3 THEN 'file_count'
        WHEN coalesce(destination, '') = '' THEN 'no_destination'
        WHEN bool_or(file_name IS NULL OR status <> 'ok') THEN 'bad_file' END AS error,
    if(error = 'bad_file', min(file_no) FILTER (file_name IS NULL OR status <> 'ok'), NULL)
        AS bad_file_no
FROM bundles LEFT JOIN ({DECODED_FILES}) USING (bundle_id)
GROUP BY bundle_id, destination"""

UPLOAD_VIOLATIONS = f"""
SELECT bundle_id, rule, faults
FROM (
    SELECT bundle_id, (count(DISTINCT file_no) <> 3)::BIGINT AS file_count,
        count(DISTINCT file_no) FILTER (coalesce({strip_whitespace("f.file_name")}, '') = '') AS file_name,
        count(DISTINCT file_no) FILTER (payload IS NULL) AS file_content,
        (coalesce(min(b.merge_type), '') NOT IN ('concatenate', 'csv_merge', 'json_merge'))::BIGINT
            AS merge_type,
        (coalesce({strip_whitespace("min(b.output_filename)")}, '') = '')::BIGINT AS output_filename
    FROM bundles b LEFT JOIN bundle_files f USING (bundle_id)
    GROUP BY bundle_id)
UNPIVOT (faults FOR rule IN (file_count, file_name, file_content, merge_type, output_filename))
WHERE faults > 0"""

CONCATENATIONS = f"""
SELECT bundle_id, count(*) AS file_count,
    string_agg('=== FILE ' || place || ': ' || file_name || ' ===' || chr(10) || text || chr(10),
        chr(10) ORDER BY file_no) AS content,
    strlen(content) AS file_size
FROM (
    SELECT * RENAME (content AS text),
        row_number() OVER (PARTITION BY bundle_id ORDER BY file_no) AS place
    FROM ({DECODED_FILES}))
GROUP BY bundle_id
HAVING bool_and(status = 'ok' AND file_name IS NOT NULL)"""

_CSV_FILES = f"""
SELECT bundle_id, file_no, content AS text,
    file_no = min(file_no) OVER (PARTITION BY bundle_id) AS is_first
FROM ({DECODED_FILES}) JOIN bundles USING (bundle_id)
WHERE merge_type = 'csv_merge'
QUALIFY bool_and(status = 'ok') OVER (PARTITION BY bundle_id)"""

MERGED_CSV_LINES = f"""
SELECT bundle_id, string_agg(line, chr(10) ORDER BY file_no, line_no) AS content,
    count(*) AS line_count
FROM (
    SELECT bundle_id, file_no, is_first, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split({strip_whitespace("text")}, chr(10)) AS lines FROM ({_CSV_FILES})))
WHERE is_first OR line_no > 1
GROUP BY bundle_id"""

_TEXT_WITHOUT_BOM = r"regexp_replace(text, '^\x{FEFF}', '')"

HEADER_DRIFT = f"""
WITH headers AS (
    SELECT bundle_id, file_no, is_first, {strip_whitespace(_TEXT_WITHOUT_BOM)} AS body,
        if(body = '', [], list_transform(
            string_split(split_part(body, chr(10), 1), ','), lambda part: {strip_whitespace("part")}))
            AS parts
    FROM ({_CSV_FILES}))
SELECT bundle_id, f.file_no,
    CASE WHEN len(e.parts) = 0 THEN 'first_empty'
        WHEN list_sort(e.parts) = list_sort(f.parts) THEN 'reordered' ELSE 'different' END AS drift,
    e.parts AS expected_names, f.parts AS found_names
FROM headers f JOIN headers e USING (bundle_id)
WHERE e.is_first AND len(f.parts) > 0 AND e.parts <> f.parts"""
