-- Every anchor is scored against every row.
WITH quantised AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS same_label,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.vector, r.vector)]), 0)::BIGINT AS score
    FROM quantised a, quantised r
    WHERE a.vec_id % 100 = 0 AND a.vec_id <> r.vec_id
), positives AS (
    FROM scored
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p
JOIN scored n ON n.anchor_id = p.anchor_id AND NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
