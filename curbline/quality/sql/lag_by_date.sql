-- The seconds from dropoff to sending, per pickup date.
WITH lags AS (
    SELECT pickup_date, date_diff('second', date_trunc('second', dropoff_dt), date_trunc('second', sent_at)) AS lag
    FROM ${clean_messages}
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (lag > 3600) AS over_hour,
       count(*) FILTER (lag > 86400) AS over_day,
       list(lag ORDER BY lag)[ceil(0.5 * trips)::INT] AS median_lag,
       list(lag ORDER BY lag)[ceil(0.99 * trips)::INT] AS p99_lag, max(lag) AS max_lag
FROM lags
GROUP BY pickup_date
