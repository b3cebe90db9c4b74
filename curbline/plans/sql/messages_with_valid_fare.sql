-- The messages whose fare is above zero.
SELECT log_partition, log_offset, fare_amount FROM ${decoded_messages} WHERE fare_amount > 0
