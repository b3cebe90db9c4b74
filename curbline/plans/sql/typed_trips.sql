-- The log's clean trips as the trip table stores them.
SELECT * EXCLUDE (log_partition, log_offset) FROM ${typed_messages}
