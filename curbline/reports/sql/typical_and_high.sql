-- The median and 90th percentile of each route's durations and fares.
SELECT pickup_location, dropoff_location, trips, mins[ceil(0.5 * trips)::INT] AS median_mins,
       mins[ceil(0.9 * trips)::INT] AS p90_mins, fares[ceil(0.5 * trips)::INT] AS median_fare,
       fares[ceil(0.9 * trips)::INT] AS p90_fare
FROM (
    SELECT pickup_location, dropoff_location, count(*) AS trips,
           list(trip_duration_mins ORDER BY trip_duration_mins) AS mins, list(fare_amount ORDER BY fare_amount) AS fares
    FROM stored_trips
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
      AND fare_amount IS NOT NULL AND trip_duration_mins > 0
    GROUP BY ALL
)
