-- Every cell of every line of the trip files, without its quotes.
SELECT file_name, line_no, line_text, is_header, column_no::INT AS column_no,
       CASE WHEN cell LIKE '"%' THEN replace(regexp_replace(cell[2:], '"$', ''), '""', '"') ELSE cell END AS cell
FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM trip_lines),
     unnest(regexp_extract_all(',' || line_text, ',((?:[^",]|"[^"]*"?)*)', 1)) WITH ORDINALITY AS cells(cell, column_no)
