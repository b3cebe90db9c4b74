-- The seven measures per date, hour and pickup location.
WITH contributions AS (
    SELECT {pickup_date: pickup_dt::DATE, pickup_hour: hour(pickup_dt)::INT, pickup_location: pickup_location} AS grp,
           1::BIGINT AS weight, total_amount AS revenue,
           [fare_amount, tip_amount, trip_distance, trip_duration_mins * 60, passenger_count]::DECIMAL(24, 9)[]
               AS amounts
    FROM stored_trips
)
FROM ${weighted_measures}
