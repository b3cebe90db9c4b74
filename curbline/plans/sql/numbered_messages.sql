-- Each message with its place, from 1, when the offset ranges of the partitions are laid end to end.
WITH spans AS (
    SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) - min(log_offset) + 1 AS span
    FROM trip_messages
    GROUP BY log_partition
), starts AS (
    SELECT *, sum(span) OVER (ORDER BY log_partition) - span AS earlier FROM spans
)
SELECT (earlier + log_offset - first_offset + 1)::BIGINT AS id, log_partition, log_offset, sent_at,
       octet_length(payload) AS payload_bytes
FROM trip_messages JOIN starts USING (log_partition)
