-- The clean trips of the log in the types of the trip table, with their offsets.
SELECT log_partition, log_offset, pickup_dt, dropoff_dt,
       round_even(pickup_location, 0)::BIGINT AS pickup_location,
       round_even(dropoff_location, 0)::BIGINT AS dropoff_location,
       trip_distance::VARCHAR::DECIMAL(8, 2) AS trip_distance,
       trip_duration_mins::VARCHAR::DECIMAL(8, 2) AS trip_duration_mins,
       fare_amount::VARCHAR::DECIMAL(8, 2) AS fare_amount,
       tip_amount::VARCHAR::DECIMAL(8, 2) AS tip_amount,
       total_amount::VARCHAR::DECIMAL(8, 2) AS total_amount,
       passenger_count, pickup_date, pickup_hour
FROM ${clean_messages}
