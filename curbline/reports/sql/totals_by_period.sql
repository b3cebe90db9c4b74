-- Trips, per-trip mean fare and revenue by day, month, year and overall.
WITH periods AS (
    SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'day'), pickup_date)::DATE) AS period_start,
           count(DISTINCT pickup_date) AS active_days, sum(trip_count)::BIGINT AS total_trips,
           sum((avg_fare * 100)::BIGINT * trip_count) FILTER (trip_count > 0) AS cents,
           sum(trip_count) FILTER (trip_count > 0 AND avg_fare IS NOT NULL) AS n,
           sum(total_revenue)::DECIMAL(22, 2) AS revenue
    FROM unnest(['day', 'month', 'year', 'all']) AS grains(grain) LEFT JOIN stored_hours ON true
    WHERE id IS NOT NULL OR grain = 'all'
    GROUP BY ALL
)
SELECT grain, period_start, active_days, total_trips,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(8, 2) AS avg_fare, revenue
FROM periods
