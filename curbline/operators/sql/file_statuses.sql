-- Whether each trip file is accepted, or why not.
SELECT file_name,
       CASE WHEN count(*) FILTER (trip_field = 'pickup_datetime') = 0 THEN 'no_pickup'
            WHEN count(*) FILTER (trip_field = 'fare_amount') = 0 THEN 'no_fare'
            WHEN count(trip_field) > count(DISTINCT trip_field) THEN 'ambiguous'
            ELSE 'accepted'
       END AS status
FROM (SELECT DISTINCT file_name FROM trip_lines) LEFT JOIN ${header_columns} USING (file_name)
GROUP BY file_name
