-- The parsed times of each message.
SELECT log_partition, log_offset, pickup_dt, dropoff_dt FROM ${judged_messages}
