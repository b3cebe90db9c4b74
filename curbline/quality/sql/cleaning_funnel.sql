-- The messages left after each stage of cleaning.
WITH everything AS ${judged_messages},
times AS (FROM everything WHERE pickup_dt IS NOT NULL AND dropoff_dt IS NOT NULL),
fare_present AS (FROM times WHERE fare_amount IS NOT NULL),
fare AS (FROM fare_present WHERE fare_amount > 0),
distance AS (FROM fare WHERE trip_distance > 0 AND trip_distance < 200),
stages(stage_no, stage, rows_left) AS (
    SELECT 1, 'read', count(*) FROM everything
    UNION ALL SELECT 2, 'times', count(*) FROM times
    UNION ALL SELECT 3, 'fare_present', count(*) FROM fare_present
    UNION ALL SELECT 4, 'fare', count(*) FROM fare
    UNION ALL SELECT 5, 'distance', count(*) FROM distance
    UNION ALL SELECT 6, 'passengers', count(*) FROM distance WHERE passenger_count BETWEEN 1 AND 6
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_dropped FROM stages
