-- What each row of "trips" adds to its hour. "amounts" holds fare, tip, distance, seconds and passengers.
SELECT {pickup_date: pickup_date, pickup_hour: pickup_hour} AS grp, 1::BIGINT AS weight,
       total_amount::VARCHAR::DECIMAL(24, 9) AS revenue,
       [fare_amount, tip_amount, trip_distance, duration_secs, passenger_count]::VARCHAR[]::DECIMAL(24, 9)[] AS amounts
FROM trips
