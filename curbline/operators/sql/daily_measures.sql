-- Trips, plain mean fare and revenue of "hours" per date.
SELECT pickup_date, total_trips,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(8, 2) AS avg_fare, daily_revenue
FROM (
    SELECT pickup_date, sum(trip_count)::BIGINT AS total_trips, (sum(avg_fare) * 100)::BIGINT AS cents,
           nullif(count(avg_fare), 0) AS n, sum(total_revenue)::DECIMAL(22, 2) AS daily_revenue
    FROM hours
    GROUP BY pickup_date
)
