WITH winners AS (
    SELECT * EXCLUDE (revision_id, revised_at), revision_id
    FROM store_revisions
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
unchanged AS (SELECT * EXCLUDE (revision_id) FROM winners INTERSECT SELECT * FROM stores)
SELECT *, NULL::BIGINT AS revision_id, 'kept' AS outcome FROM stores ANTI JOIN winners USING (store_id)
UNION ALL
SELECT *, CASE WHEN store_id IN (SELECT store_id FROM unchanged) THEN 'unchanged'
               WHEN store_id IN (SELECT store_id FROM stores) THEN 'updated' ELSE 'inserted' END
FROM winners
