-- The zone layout under the names of the nine fields.
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, pulocationid::DOUBLE AS pickup_location,
       dolocationid::DOUBLE AS dropoff_location, fare_amount, tip_amount, total_amount, zone_trips AS source
FROM zone_trips
