-- The stored columns of the log's clean trips, before rounding.
SELECT pickup_dt, dropoff_dt, pickup_location, dropoff_location, trip_distance, trip_duration_mins,
       fare_amount, tip_amount, total_amount, passenger_count, pickup_date, pickup_hour
FROM ${clean_messages}
