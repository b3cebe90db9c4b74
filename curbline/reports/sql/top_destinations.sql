-- The five most common destinations of each pickup location.
WITH routes AS (
    SELECT pickup_location, dropoff_location, count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM stored_trips
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_location,
       (row_number() OVER (PARTITION BY pickup_location ORDER BY trips DESC, dropoff_location))::INT AS row_no,
       dropoff_location, origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_location) AS trip_share, revenue
FROM routes
LEFT JOIN city_zones AS origin ON origin.location_id = pickup_location
LEFT JOIN city_zones AS destination ON destination.location_id = dropoff_location
QUALIFY row_no <= 5
