-- The files whose content is the start of another file's.
WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, count(*) AS n
    FROM trip_lines
    GROUP BY file_name
    HAVING n > 1
)
SELECT b.file_name, a.file_name AS copy_of, b.n AS line_count, a.n = b.n AS is_whole
FROM files AS a JOIN files AS b ON a.content[2] = b.content[2] AND a.content[:b.n] = b.content
WHERE a.n > b.n OR a.file_name < b.file_name
QUALIFY row_number() OVER (PARTITION BY b.file_name ORDER BY a.n DESC, a.file_name) = 1
