-- The messages with two valid times and a fare.
SELECT log_partition, log_offset, pickup_dt, dropoff_dt, fare_amount
FROM ${judged_messages}
WHERE pickup_dt IS NOT NULL AND dropoff_dt IS NOT NULL AND fare_amount IS NOT NULL
