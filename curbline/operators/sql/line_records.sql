-- Each line of the accepted files that is no header and not empty, as a typed raw trip.
WITH data_lines AS (
    FROM trip_lines QUALIFY line_text NOT IN ('', arg_min(line_text, line_no) OVER (PARTITION BY file_name))
), records AS (
    SELECT file_name, line_no, pickup_datetime, dropoff_datetime,
           try_cast(COLUMNS('_(count|distance|location|amount)$') AS DOUBLE)
    FROM ${recognised_cells} SEMI JOIN data_lines USING (file_name, line_no)
)
FROM ${finite_records}
