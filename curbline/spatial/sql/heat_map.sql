-- Clean pickups, mean fare and busiest hour per cell.
WITH pickups AS (
    SELECT floor((source.pickup_longitude::VARCHAR::DECIMAL(18, 6) * 1000000)::BIGINT / 2000)::INT AS cell_x,
           floor((source.pickup_latitude::VARCHAR::DECIMAL(18, 6) * 1000000)::BIGINT / 2000)::INT AS cell_y,
           fare_amount, pickup_hour, count(*) OVER (PARTITION BY cell_x, cell_y, pickup_hour) AS hour_trips
    FROM ${clean_coordinate_trips}
    WHERE abs(source.pickup_longitude) <= 180 AND abs(source.pickup_latitude) <= 90
      AND 0 NOT IN (source.pickup_longitude, source.pickup_latitude)
)
SELECT cell_x, cell_y, count(*) AS trips, avg(fare_amount) AS avg_fare,
       first(pickup_hour ORDER BY hour_trips DESC, pickup_hour) AS busiest_hour
FROM pickups
GROUP BY ALL
