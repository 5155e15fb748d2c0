-- Each document without the lines that ten or more documents share.
-- Every row is a document, whatever its id.
WITH split AS (
    SELECT
        row_number() OVER () AS document,
        doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT document, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT
        *,
        line_key <> '' AND count(DISTINCT document) OVER (PARTITION BY line_key) >= 10 AS goes
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY document, doc_id
