-- What becomes of the lines of each trip file.
WITH data_lines AS (
    SELECT file_name, line_no, pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL AS complete, fare_amount
    FROM trip_lines LEFT JOIN ${line_records} USING (file_name, line_no)
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND line_text <> ''
)
SELECT file_name, status, count(line_no) AS data_lines,
       count(*) FILTER (status = 'accepted' AND NOT complete) AS dropped_missing,
       count(*) FILTER (complete AND fare_amount <= 0) AS dropped_fare,
       count(*) FILTER (complete AND fare_amount > 0) AS published
FROM ${file_statuses} LEFT JOIN data_lines USING (file_name)
GROUP BY ALL
