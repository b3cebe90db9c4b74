-- Each date's hour with the most trips.
SELECT pickup_date, pickup_hour, coalesce(trip_count, 0) AS trips, avg_fare, total_revenue::DECIMAL(22, 2) AS revenue,
       (sum(trips) OVER (PARTITION BY pickup_date))::BIGINT AS day_trips
FROM ${compacted_hours}
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pickup_hour) = 1
