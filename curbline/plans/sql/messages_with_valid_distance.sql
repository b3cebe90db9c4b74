-- The messages whose distance is strictly between 0 and 200 miles.
SELECT log_partition, log_offset, trip_distance FROM ${decoded_messages} WHERE trip_distance > 0 AND trip_distance < 200
