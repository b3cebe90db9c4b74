-- The size, span and freshness of both stored tables, and their rows that break a rule of the table.
WITH both_tables AS (
    SELECT 'clean_trips' AS table_name, id, pickup_date, inserted_at,
           pickup_date = pickup_dt::DATE AND pickup_hour = hour(pickup_dt) AS is_in_place
    FROM stored_trips
    UNION ALL
    SELECT 'hourly_aggregates', id, pickup_date, inserted_at, pickup_hour BETWEEN 0 AND 23 FROM stored_hours
)
SELECT table_name, count(id) AS row_count, count(id) - count(DISTINCT id) AS repeated_ids,
       count(id) FILTER (is_in_place IS NOT TRUE) AS misfiled, count(id) - count(inserted_at) AS without_load_time,
       min(pickup_date) AS first_date, max(pickup_date) AS last_date, max(inserted_at) AS last_inserted_at
FROM (VALUES ('clean_trips'), ('hourly_aggregates')) AS names(table_name) LEFT JOIN both_tables USING (table_name)
GROUP BY table_name
