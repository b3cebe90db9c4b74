-- The offset range, holes and volume of each log partition.
WITH paired AS (
    SELECT *, coalesce(octet_length(payload), 0) AS bytes,
           lag(log_offset) OVER in_order AS offset_before, lag(sent_at) OVER in_order AS sent_before
    FROM trip_messages
    WINDOW in_order AS (PARTITION BY log_partition ORDER BY log_offset)
)
SELECT log_partition, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (log_offset - offset_before > 1) AS gaps,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(*) FILTER (sent_at < sent_before) AS time_reversals,
       count(*) FILTER (bytes = 0) AS empty_payloads, sum(bytes)::BIGINT AS payload_bytes
FROM paired
GROUP BY log_partition
