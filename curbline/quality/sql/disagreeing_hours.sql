-- The hours in which the two stored tables differ.
WITH a AS (
    SELECT pickup_dt::DATE AS day, hour(pickup_dt)::INT AS hour, count(*) AS n, sum(total_amount) AS revenue
    FROM stored_trips
    GROUP BY ALL
), b AS (
    SELECT pickup_date AS day, pickup_hour AS hour, sum(coalesce(trip_count, 0)) AS n, sum(total_revenue) AS revenue
    FROM stored_hours
    GROUP BY ALL
)
SELECT day AS pickup_date, hour AS pickup_hour, coalesce(a.n, 0) AS trip_rows, coalesce(b.n, 0)::BIGINT AS hourly_trips,
       coalesce(a.revenue, 0)::DECIMAL(22, 2) AS trip_revenue, coalesce(b.revenue, 0)::DECIMAL(22, 2) AS hourly_revenue,
       CASE WHEN b.n IS NULL THEN 'no_hourly_rows' WHEN a.n IS NULL THEN 'no_trips'
            WHEN a.n <> b.n THEN 'count_differs' ELSE 'revenue_differs' END AS problem
FROM a FULL JOIN b USING (day, hour)
WHERE trip_rows <> hourly_trips OR trip_revenue <> hourly_revenue
