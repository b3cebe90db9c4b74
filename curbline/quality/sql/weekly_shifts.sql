-- How far each week's values are distributed from those of the week before.
WITH counts AS (
    SELECT field_name, date_trunc('week', pickup_dt)::DATE AS week_start,
           floor(4 * ln(1 + greatest(reading::DOUBLE, 0))) AS band, count(*) AS n
    FROM stored_trips UNPIVOT (reading FOR field_name IN (trip_distance, trip_duration_mins, fare_amount, tip_amount))
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY field_name, week_start) AS share FROM counts
), earlier AS (
    SELECT * REPLACE (week_start + 7 AS week_start) FROM shares
)
SELECT field_name, week_start, sum(shares.n)::BIGINT AS trips, sum(earlier.n)::BIGINT AS trips_week_before,
       sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) / 2 AS shift
FROM shares FULL JOIN earlier USING (field_name, week_start, band)
GROUP BY field_name, week_start
HAVING trips > 0 AND trips_week_before > 0
