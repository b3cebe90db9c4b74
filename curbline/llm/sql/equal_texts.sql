-- Each document with the largest id and the number of the documents that have its text.
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM (SELECT doc_id, text FROM documents)
WINDOW equal AS (PARTITION BY coalesce(text, ''))
