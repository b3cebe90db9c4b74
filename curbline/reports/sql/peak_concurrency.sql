-- The most trips under way at any pickup of each date.
WITH trips AS (FROM stored_trips WHERE dropoff_dt > pickup_dt), ends AS (
    SELECT pickup_dt AS instant, 1 AS change FROM trips UNION ALL SELECT dropoff_dt, -1 FROM trips
), swept AS (
    SELECT *, sum(change) OVER (ORDER BY instant RANGE UNBOUNDED PRECEDING) AS under_way FROM ends
)
SELECT instant::DATE AS pickup_date, count(*) AS trips, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM swept
WHERE change = 1
GROUP BY ALL
