-- The rows of "raw_trips" with parsed times, the derived columns and the verdict of the cleaning rules.
WITH parsed AS (
    SELECT *, [
        try_cast(regexp_extract(
            text, '^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?)\s*(Z|[+-]\d\d(:?\d\d)?)?\s*$', 1
        ) AS TIMESTAMP)
        FOR text IN [pickup_datetime, dropoff_datetime]
    ] AS times
    FROM raw_trips
)
SELECT * EXCLUDE (times), times[1] AS pickup_dt, times[2] AS dropoff_dt,
       date_diff('second', date_trunc('second', pickup_dt), date_trunc('second', dropoff_dt)) AS duration_secs,
       duration_secs / 60 AS trip_duration_mins, pickup_dt::DATE AS pickup_date, hour(pickup_dt)::INT AS pickup_hour,
       (pickup_dt IS NOT NULL AND dropoff_dt IS NOT NULL AND fare_amount > 0
        AND trip_distance > 0 AND trip_distance < 200 AND passenger_count BETWEEN 1 AND 6) IS TRUE AS is_clean
FROM parsed
