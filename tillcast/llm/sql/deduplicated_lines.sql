WITH
lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
triples AS (
    SELECT doc_id, line_no,
           line || chr(10) || lead(line, 1) OVER in_order || chr(10) || lead(line, 2) OVER in_order AS content
    FROM lines
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY line_no)
),
later AS (
    SELECT doc_id, line_no
    FROM triples
    WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
),
covered AS (SELECT DISTINCT doc_id, line_no + step AS line_no, true AS is_removed FROM later, range(3) AS steps (step)),
remainders AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE is_removed IS NULL), '') AS remainder,
           count(*) AS n_lines,
           count(is_removed) AS n_lines_removed
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(remainder, text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN remainders USING (doc_id)
