-- The hourly rows of a run on the morning of 16 March and of one that takes the rest of the log.
WITH cuts AS (
    SELECT log_partition, min(log_offset) AS cut FROM trip_messages WHERE sent_at >= '2017-03-16' GROUP BY ALL
), runs AS (
    SELECT *, if(log_offset >= cut, 2, 1) AS run_no FROM ${clean_messages} LEFT JOIN cuts USING (log_partition)
)
(WITH trips AS (FROM runs WHERE run_no = 1) SELECT 1 AS run_no, * FROM ${hourly_measures})
UNION ALL
(WITH trips AS (FROM runs WHERE run_no = 2) SELECT 2 AS run_no, * FROM ${hourly_measures})
