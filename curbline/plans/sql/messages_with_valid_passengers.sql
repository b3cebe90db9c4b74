-- The messages with one to six passengers.
SELECT log_partition, log_offset, passenger_count FROM ${decoded_messages} WHERE passenger_count BETWEEN 1 AND 6
