-- The numeric fields of the zone layout, profiled per meter maker.
WITH readings AS (
    SELECT vendorid, field_name, reading, if(isfinite(reading), reading + 0, NULL) AS number
    FROM zone_trips
    UNPIVOT INCLUDE NULLS (
        reading FOR field_name IN (passenger_count, trip_distance, fare_amount, tip_amount, total_amount)
    )
)
SELECT vendorid, field_name, count(*) AS row_count, count(*) - count(reading) AS null_count,
       count(reading) - count(number) AS non_finite, count(*) FILTER (number = 0) AS zeros,
       count(*) FILTER (number < 0) AS negatives, count(DISTINCT number) AS distinct_values,
       min(number) AS min_value, max(number) AS max_value
FROM readings
GROUP BY ALL
