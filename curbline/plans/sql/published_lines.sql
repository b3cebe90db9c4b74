-- The trips that the files put into the log.
SELECT * EXCLUDE (file_name, line_no) FROM ${charged_lines}
