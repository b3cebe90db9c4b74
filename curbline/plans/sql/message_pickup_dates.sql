-- The pickup date of each message.
SELECT log_partition, log_offset, pickup_date FROM ${judged_messages}
