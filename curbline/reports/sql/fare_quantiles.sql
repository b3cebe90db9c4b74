-- The median and high fares per date and hour, and per date.
SELECT pickup_date, pickup_hour, trips, fares[ceil(0.5 * trips)::INT] AS p50_fare,
       fares[ceil(0.9 * trips)::INT] AS p90_fare, fares[ceil(0.99 * trips)::INT] AS p99_fare
FROM (
    SELECT pickup_dt::DATE AS pickup_date, hour(pickup_dt)::INT AS pickup_hour, count(*) AS trips,
           list(fare_amount ORDER BY fare_amount) AS fares
    FROM stored_trips
    WHERE fare_amount IS NOT NULL
    GROUP BY pickup_dt::DATE, ROLLUP (hour(pickup_dt)::INT)
)
