"""DuckDB reference queries for the results that can be expressed in SQL."""

EXACT_GROUPS = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""

TEXTS_WITHOUT_REPEATED_RUNS = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line FROM split),
worded AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
removed AS (
    SELECT doc_id, number, true AS gone
    FROM worded
    QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, number) > 1
)
SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
FROM lines LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""
