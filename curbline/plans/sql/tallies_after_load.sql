-- What both tables hold per date after one complete load.
SELECT pickup_date, sum(trip_count)::BIGINT AS trip_rows, count(*) AS hour_rows,
       sum(trip_count)::BIGINT AS total_trips, sum(total_revenue)::DECIMAL(22, 2) AS daily_revenue
FROM ${log_hours}
GROUP BY pickup_date
