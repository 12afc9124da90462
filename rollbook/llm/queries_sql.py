"""DuckDB reference SQL defining the expected results of selected corpus queries."""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
occurrences AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, count(*) AS n FROM occurrences
    GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
usual AS (
    SELECT lang, term,
        1 + 1000000000 * (n + 5)::HUGEINT // sum(n + 5) OVER (PARTITION BY lang) AS q
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM sources JOIN usual USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 5)::HUGEINT // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS f
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, f::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""
