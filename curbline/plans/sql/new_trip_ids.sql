-- The ids that the clean messages get on top of the stored trips.
SELECT id + (SELECT greatest(max(id), 0) FROM stored_trips) AS id, log_partition, log_offset
FROM ${numbered_messages} JOIN ${clean_messages} USING (log_partition, log_offset)
