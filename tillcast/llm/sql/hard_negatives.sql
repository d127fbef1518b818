WITH kept AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), pairs AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_positive,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM kept AS anchor JOIN kept AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT * FROM pairs WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positives.vec_id ORDER BY pairs.score DESC, pairs.vec_id))::INT AS rank,
    pairs.vec_id AS negative_id, positives.score AS positive_score, pairs.score AS negative_score
FROM positives JOIN pairs USING (anchor_id)
WHERE NOT pairs.is_positive AND 100 * pairs.score BETWEEN 30 * positives.score AND 90 * positives.score
QUALIFY rank <= 10
