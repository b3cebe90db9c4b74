-- The trips whose fare is more than three interquartile ranges above their route's third quartile.
WITH trips AS (FROM ${trips_between_zones} WHERE fare_amount IS NOT NULL), routes AS (
    SELECT pickup_location, dropoff_location, count(*) AS route_trips,
           list(fare_amount ORDER BY fare_amount)[ceil(0.25 * route_trips)::INT] AS q1,
           list(fare_amount ORDER BY fare_amount)[ceil(0.75 * route_trips)::INT] AS q3
    FROM trips
    GROUP BY pickup_location, dropoff_location
)
SELECT id, pickup_location, dropoff_location, fare_amount, route_trips, q1, q3
FROM trips JOIN routes USING (pickup_location, dropoff_location)
WHERE route_trips >= 5 AND fare_amount > q3 + 3 * (q3 - q1)
