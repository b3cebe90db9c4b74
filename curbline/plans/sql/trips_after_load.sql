-- The trip table once the log has been appended to the stored trips.
SELECT * EXCLUDE (inserted_at) FROM stored_trips
UNION ALL BY NAME
SELECT * EXCLUDE (log_partition, log_offset)
FROM ${typed_messages} JOIN ${new_trip_ids} USING (log_partition, log_offset)
