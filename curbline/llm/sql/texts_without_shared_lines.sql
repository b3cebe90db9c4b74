-- Each document less the long lines that three documents or more hold, unless it is the last of those.
WITH lines AS (
    SELECT doc_id, line_no, line,
           translate(trim(line, E' \t\n\x0b\f\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS split(line, line_no)
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3 AND doc_id < max(doc_id) OVER alike AS goes
    FROM lines
    WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
