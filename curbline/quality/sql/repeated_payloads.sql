-- The first message of each payload that occurs more than once.
SELECT log_partition, log_offset, count(*) OVER same AS copies, sent_at AS first_sent_at,
       max(sent_at) OVER same AS last_sent_at, count(DISTINCT log_partition) OVER same AS partitions_hit
FROM trip_messages
WHERE octet_length(payload) > 0
WINDOW same AS (PARTITION BY payload)
QUALIFY copies > 1 AND row_number() OVER (PARTITION BY payload ORDER BY sent_at, log_partition, log_offset) = 1
