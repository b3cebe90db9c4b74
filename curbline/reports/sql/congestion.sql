-- Speed by pickup district and hour.
SELECT district, hour(pickup_dt)::INT AS pickup_hour, count(*) AS trips,
       60 * sum(trip_distance)::DOUBLE / sum(trip_duration_mins) AS mph,
       max(mph) OVER (PARTITION BY district) / mph AS slowdown
FROM stored_trips LEFT JOIN city_zones ON location_id = pickup_location
WHERE trip_distance > 0 AND trip_duration_mins BETWEEN 1 AND 180
GROUP BY district, hour(pickup_dt)
