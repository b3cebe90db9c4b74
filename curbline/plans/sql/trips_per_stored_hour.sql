-- The stored trips per stored date and hour.
SELECT pickup_date, pickup_hour, count(*) AS trips, min(pickup_dt) AS first_pickup, max(pickup_dt) AS last_pickup,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM stored_trips
GROUP BY ALL
