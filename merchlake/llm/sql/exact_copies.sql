WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY content)
