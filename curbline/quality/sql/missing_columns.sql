-- Per field, the accepted files that have no column for it.
SELECT trip_field, trip_field IN ('dropoff_datetime', 'passenger_count', 'trip_distance') AS loses_every_trip,
       count(*) AS files, min(file_name) AS first_file, max(file_name) AS last_file
FROM (
    SELECT file_name, unnest([
               'dropoff_datetime', 'passenger_count', 'trip_distance', 'pickup_location', 'dropoff_location',
               'tip_amount', 'total_amount'
           ]) AS trip_field
    FROM ${file_statuses}
    WHERE status = 'accepted'
) ANTI JOIN ${header_columns} USING (file_name, trip_field)
GROUP BY trip_field
