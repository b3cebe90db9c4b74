-- The fifty clean messages with the latest pickups.
SELECT (row_number() OVER (ORDER BY pickup_dt DESC, log_partition, log_offset))::INT AS row_no,
       log_partition, log_offset, pickup_dt, dropoff_dt, fare_amount, total_amount
FROM ${typed_messages}
QUALIFY row_no <= 50
