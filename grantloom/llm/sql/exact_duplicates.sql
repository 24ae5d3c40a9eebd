WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS length, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first(doc_id) OVER by_precedence AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER by_precedence = 1 AS kept, sha256(bare) AS text_sha256
FROM normalised
WINDOW by_precedence AS (PARTITION BY bare ORDER BY length DESC, doc_id NULLS LAST)
