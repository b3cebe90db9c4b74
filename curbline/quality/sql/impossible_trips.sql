-- The clean trips whose time, speed or distance cannot be true.
WITH points AS (
    SELECT *, source.pickup_longitude AS x1, source.pickup_latitude AS y1,
           source.dropoff_longitude AS x2, source.dropoff_latitude AS y2
    FROM ${clean_coordinate_trips}
)
SELECT pickup_dt, dropoff_dt, trip_distance, duration_secs,
       CASE WHEN abs(x1) <= 180 AND abs(x2) <= 180 AND abs(y1) <= 90 AND abs(y2) <= 90 AND 0 NOT IN (x1, y1, x2, y2)
            THEN 2 * 3958.8 * asin(sqrt(
                sin(radians(y2 - y1) / 2) ** 2 + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ** 2
            ))
       END AS straight_miles,
       CASE WHEN duration_secs <= 0 THEN 'no_duration'
            WHEN duration_secs > 21600 THEN 'too_long'
            WHEN trip_distance * 36 > duration_secs THEN 'too_fast'
            WHEN straight_miles > trip_distance + 0.5 THEN 'too_short'
       END AS problem
FROM points
WHERE problem IS NOT NULL
