-- The pickup hour of each message.
SELECT log_partition, log_offset, pickup_hour FROM ${judged_messages}
