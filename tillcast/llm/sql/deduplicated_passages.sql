WITH
words AS (
    SELECT doc_id, unnest(parts) AS word, unnest(range(len(parts))) AS word_no,
           unnest([array_to_string(parts[n : n + 49], ' ') FOR n IN range(1, len(parts) - 48)]) AS passage
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
),
starts AS (
    SELECT doc_id, word, word_no, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM words
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 49 PRECEDING) AS is_removed FROM starts
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (WHERE is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (WHERE NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
