-- Fares and tips for each whole number of miles.
SELECT whole_miles, trips,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(8, 2) AS avg_fare,
       fare_per_mile, tip_rate
FROM (
    SELECT floor(trip_distance)::INT AS whole_miles, count(*) AS trips,
           (sum(fare_amount) * 100)::BIGINT AS cents, nullif(count(fare_amount), 0) AS n,
           (sum(fare_amount) FILTER (trip_distance IS NOT NULL))::DOUBLE
               / nullif(sum(trip_distance) FILTER (fare_amount IS NOT NULL), 0) AS fare_per_mile,
           (sum(tip_amount) FILTER (fare_amount IS NOT NULL))::DOUBLE
               / nullif(sum(fare_amount) FILTER (tip_amount IS NOT NULL), 0) AS tip_rate
    FROM stored_trips
    GROUP BY ALL
)
