-- Trips between each pair of districts per week.
SELECT date_trunc('week', pickup_dt)::DATE AS week_start, origin.district AS pickup_district,
       destination.district AS dropoff_district, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM stored_trips
LEFT JOIN city_zones AS origin ON origin.location_id = pickup_location
LEFT JOIN city_zones AS destination ON destination.location_id = dropoff_location
GROUP BY ALL
