-- What each write added to each stored table.
SELECT 'clean_trips' AS table_name, inserted_at, count(*) AS row_count, count(*) AS trips,
       sum(total_amount)::DECIMAL(22, 2) AS revenue, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
       min(id) AS first_id, max(id) AS last_id
FROM stored_trips
GROUP BY inserted_at
UNION ALL
SELECT 'hourly_aggregates', inserted_at, count(*), sum(trip_count)::BIGINT, sum(total_revenue)::DECIMAL(22, 2),
       min(pickup_date), max(pickup_date), min(id), max(id)
FROM stored_hours
GROUP BY inserted_at
