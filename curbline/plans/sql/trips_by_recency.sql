-- The stored trips with their place when the latest pickup comes first.
SELECT *, row_number() OVER (
           ORDER BY pickup_dt DESC, dropoff_dt, pickup_location, dropoff_location, trip_distance, trip_duration_mins,
                    fare_amount, tip_amount, total_amount, passenger_count, pickup_date, pickup_hour, id
       ) AS place
FROM stored_trips
