SELECT
    doc_id,
    first_value(doc_id) OVER (equal ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
    count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept,
    digest AS text_sha256
FROM (
    SELECT *, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS digest
    FROM documents
)
WINDOW equal AS (PARTITION BY digest)
