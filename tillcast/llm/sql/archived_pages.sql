WITH digested AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || substr(bits, n, 5))::INTEGER, 1) FOR n IN range(1, 161, 5)],
           '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM digested
