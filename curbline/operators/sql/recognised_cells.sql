-- The text of the nine fields in each line of the accepted files. An absent column gives its default.
WITH placed AS (
    SELECT file_name, line_no, trip_field, nullif(cells.cell, '') AS cell
    FROM trip_lines
    JOIN ${file_statuses} USING (file_name)
    JOIN ${header_columns} USING (file_name)
    LEFT JOIN ${file_cells} AS cells USING (file_name, line_no, column_no)
    WHERE status = 'accepted' AND trip_field IS NOT NULL
), fields AS (
    SELECT file_name, line_no, map_from_entries(list((trip_field, [cell]))) AS cells FROM placed GROUP BY ALL
)
SELECT file_name, line_no,
       cells['pickup_datetime'][1] AS pickup_datetime,
       coalesce(cells['dropoff_datetime'], [''])[1] AS dropoff_datetime,
       coalesce(cells['passenger_count'], ['0'])[1] AS passenger_count,
       coalesce(cells['trip_distance'], ['0'])[1] AS trip_distance,
       coalesce(cells['pickup_location'], ['0'])[1] AS pickup_location,
       coalesce(cells['dropoff_location'], ['0'])[1] AS dropoff_location,
       cells['fare_amount'][1] AS fare_amount,
       coalesce(cells['tip_amount'], ['0'])[1] AS tip_amount,
       coalesce(cells['total_amount'], ['0'])[1] AS total_amount
FROM fields
