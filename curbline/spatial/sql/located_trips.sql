-- Each trip's zones and districts.
WITH located AS (FROM ${point_zones} JOIN city_zones USING (location_id))
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, a.location_id AS pickup_location, b.location_id AS dropoff_location,
       a.district AS pickup_district, b.district AS dropoff_district
FROM geo_trips
LEFT JOIN located AS a ON a.x = pickup_longitude AND a.y = pickup_latitude
LEFT JOIN located AS b ON b.x = dropoff_longitude AND b.y = dropoff_latitude
