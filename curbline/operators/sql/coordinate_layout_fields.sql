-- The coordinate layout under the names of the nine fields.
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, pickup_longitude AS pickup_location, dropoff_longitude AS dropoff_location,
       fare_amount, tip_amount, total_amount, geo_trips AS source
FROM geo_trips
