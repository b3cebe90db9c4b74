-- Each message with the nine fields of its payload.
WITH documents AS (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM trip_messages
), fields AS (
    SELECT *, [
        CASE WHEN json_type(doc, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(doc ->> name AS DOUBLE) END
        FOR name IN ['trip_distance', 'pickup_location', 'dropoff_location',
                     'fare_amount', 'tip_amount', 'total_amount']
    ] AS numbers
    FROM documents
), records AS (
    SELECT log_partition, log_offset, sent_at,
           doc ->> 'pickup_datetime' AS pickup_datetime, doc ->> 'dropoff_datetime' AS dropoff_datetime,
           CASE WHEN json_type(doc, 'passenger_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'passenger_count' AS INT) END AS passenger_count,
           numbers[1] AS trip_distance, numbers[2] AS pickup_location, numbers[3] AS dropoff_location,
           numbers[4] AS fare_amount, numbers[5] AS tip_amount, numbers[6] AS total_amount
    FROM fields
)
FROM ${finite_records}
