-- Per table and date, what stays and what goes when the loads of one afternoon and evening are rolled back.
WITH both_tables AS (
    SELECT 'clean_trips' AS table_name, pickup_date, inserted_at, 1 AS trips, total_amount AS amount FROM stored_trips
    UNION ALL
    SELECT 'hourly_aggregates', pickup_date, inserted_at, trip_count, total_revenue FROM stored_hours
), judged AS (
    SELECT *, (inserted_at >= '2017-03-10 08:00:00' AND inserted_at < '2017-03-11') IS TRUE AS goes FROM both_tables
)
SELECT table_name, pickup_date, count(*) FILTER (NOT goes) AS kept_rows, count(*) FILTER (goes) AS removed_rows,
       coalesce(sum(trips) FILTER (NOT goes), 0)::BIGINT AS kept_trips,
       coalesce(sum(trips) FILTER (goes), 0)::BIGINT AS removed_trips,
       coalesce(sum(amount) FILTER (NOT goes), 0)::DECIMAL(22, 2) AS kept_revenue,
       coalesce(sum(amount) FILTER (goes), 0)::DECIMAL(22, 2) AS removed_revenue
FROM judged
GROUP BY ALL
