-- The trips of the rejected messages that are clean once names, numbers and times are read leniently.
WITH documents AS (
    SELECT try_cast(try(decode(payload)) AS JSON) AS doc, json_keys(doc) AS names,
           [lower(name) FOR name IN names] AS lowered
    FROM trip_messages SEMI JOIN ${rejected_messages} USING (log_partition, log_offset)
), texts AS (
    SELECT [
        upper(doc ->> names[list_position(lowered, name)])
        FOR name IN ['pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance', 'pickup_location',
                     'dropoff_location', 'fare_amount', 'tip_amount', 'total_amount']
    ] AS texts
    FROM documents
), fields AS (
    SELECT [coalesce(try_strptime(text, '%m/%d/%Y %I:%M:%S %p')::VARCHAR, text) FOR text IN texts[:2]] AS times,
           [try_cast(text AS DOUBLE) FOR text IN texts[3:]] AS numbers
    FROM texts
), records AS (
    SELECT times[1] AS pickup_datetime, times[2] AS dropoff_datetime, numbers[1] AS passenger_count,
           numbers[2] AS trip_distance, numbers[3] AS pickup_location, numbers[4] AS dropoff_location,
           numbers[5] AS fare_amount, numbers[6] AS tip_amount, numbers[7] AS total_amount
    FROM fields
    WHERE numbers[1] = trunc(numbers[1])
), raw_trips AS ${finite_records}
SELECT pickup_dt::VARCHAR AS pickup_datetime, dropoff_dt::VARCHAR AS dropoff_datetime, passenger_count, trip_distance,
       pickup_location, dropoff_location, fare_amount, tip_amount, total_amount
FROM ${judged_trips}
WHERE is_clean
