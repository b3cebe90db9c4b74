-- The share of rejected messages per hour of sending.
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages, count(*) FILTER (NOT is_clean) AS rejected,
       rejected / messages AS rejected_share, rejected * 10 > messages AS alert
FROM ${judged_messages}
GROUP BY hour_start
