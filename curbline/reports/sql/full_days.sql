-- All 24 hours of every date in the hourly table.
SELECT *, (sum(trips) OVER (PARTITION BY pickup_date ORDER BY pickup_hour))::BIGINT AS trips_so_far
FROM (
    SELECT pickup_date, pickup_hour, coalesce(sum(trip_count), 0)::BIGINT AS trips,
           coalesce(sum(total_revenue), 0)::DECIMAL(22, 2) AS revenue, count(id) = 0 AS is_filled
    FROM (SELECT DISTINCT pickup_date, unnest(range(24))::INT AS pickup_hour FROM stored_hours)
    LEFT JOIN stored_hours USING (pickup_date, pickup_hour)
    GROUP BY ALL
)
