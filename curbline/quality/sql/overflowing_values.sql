-- The values of clean trips that do not fit the trip table.
SELECT pickup_dt, dropoff_dt, source.pulocationid AS pickup_location, column_name, amount
FROM ${clean_zone_trips}
UNPIVOT (amount FOR column_name IN (fare_amount, tip_amount, total_amount, trip_duration_mins))
WHERE try_cast(amount::VARCHAR AS DECIMAL(8, 2)) IS NULL
