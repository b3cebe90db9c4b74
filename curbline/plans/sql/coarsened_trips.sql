-- Each trip at the finest level of detail at which it is one of five different trips or more.
WITH placed AS (
    SELECT (pickup_dt, dropoff_dt) AS times, pickup_dt::DATE AS day, hour(pickup_dt)::INT AS hour,
           origin.district AS origin, target.district AS target, pickup_location, dropoff_location,
           floor(trip_distance)::INT AS whole_miles, floor(fare_amount)::INT AS whole_fare
    FROM stored_trips
    LEFT JOIN city_zones AS origin ON origin.location_id = pickup_location
    LEFT JOIN city_zones AS target ON target.location_id = dropoff_location
), by_zone AS (
    SELECT *, count(DISTINCT times) OVER (PARTITION BY day, hour, pickup_location, dropoff_location) >= 5 AS is_fine
    FROM placed
), by_hour AS (
    SELECT *, is_fine OR count(DISTINCT times) OVER (PARTITION BY is_fine, day, hour, origin, target) >= 5 AS has_hour
    FROM by_zone
)
SELECT CASE WHEN is_fine THEN 1 WHEN has_hour THEN 2 ELSE 3 END AS detail_level, day AS pickup_date,
       if(has_hour, hour, NULL) AS pickup_hour, origin AS pickup_district, target AS dropoff_district,
       if(is_fine, pickup_location, NULL) AS pickup_location, if(is_fine, dropoff_location, NULL) AS dropoff_location,
       whole_miles, whole_fare
FROM by_hour
QUALIFY has_hour OR count(DISTINCT times) OVER (PARTITION BY has_hour, day, origin, target) >= 5
