-- Daily totals, seven-day totals and the change from a week before.
WITH days AS (
    SELECT pickup_date, coalesce(sum(trip_count), 0)::BIGINT AS total_trips,
           coalesce(sum(total_revenue), 0)::DECIMAL(22, 2) AS daily_revenue
    FROM stored_hours
    GROUP BY pickup_date
)
SELECT today.*, (sum(today.total_trips) OVER week)::BIGINT AS trips_7d,
       (sum(today.daily_revenue) OVER week)::DECIMAL(22, 2) AS revenue_7d, earlier.total_trips AS trips_week_before,
       today.total_trips / nullif(earlier.total_trips, 0) AS week_ratio
FROM days AS today LEFT JOIN days AS earlier ON earlier.pickup_date = today.pickup_date - 7
WINDOW week AS (ORDER BY today.pickup_date RANGE INTERVAL 6 DAYS PRECEDING)
