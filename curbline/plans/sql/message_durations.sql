-- The unrounded duration of each message's trip.
SELECT log_partition, log_offset, trip_duration_mins FROM ${judged_messages}
