-- The columns of each trip file and the field that each one feeds.
SELECT file_name, column_no, cell AS header_name,
       CASE WHEN regexp_matches(lower(cell), 'pickup_datetime|tpep_pickup') THEN 'pickup_datetime'
            WHEN regexp_matches(lower(cell), 'dropoff_datetime|tpep_dropoff') THEN 'dropoff_datetime'
            WHEN lower(cell) IN ('pulocationid', 'pickup_longitude') THEN 'pickup_location'
            WHEN lower(cell) IN ('dolocationid', 'dropoff_longitude') THEN 'dropoff_location'
            WHEN lower(cell) IN ('passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount')
            THEN lower(cell)
       END AS trip_field
FROM ${file_cells}
WHERE is_header AND line_text <> ''
