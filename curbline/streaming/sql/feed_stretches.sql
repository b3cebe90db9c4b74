-- Each partition's runs of messages that follow each other by less than thirty minutes.
WITH paused AS (
    SELECT log_partition, sent_at,
           sent_at >= lag(sent_at) OVER (PARTITION BY log_partition ORDER BY sent_at) + INTERVAL 30 MINUTES
               AS follows_pause
    FROM trip_messages
), numbered AS (
    SELECT *, sum(if(follows_pause, 1, 0)) OVER (PARTITION BY log_partition ORDER BY sent_at) AS stretch FROM paused
)
SELECT log_partition, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages
FROM numbered
GROUP BY log_partition, stretch
