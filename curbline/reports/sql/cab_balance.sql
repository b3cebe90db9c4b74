-- Dropoffs against pickups per location and hour.
WITH ends AS (
    SELECT pickup_location AS location_id, pickup_dt AS instant, -1 AS change FROM stored_trips
    UNION ALL
    SELECT dropoff_location, dropoff_dt, 1 FROM stored_trips
), flows AS (
    SELECT location_id, instant::DATE AS flow_date, hour(instant)::INT AS flow_hour,
           count(*) FILTER (change < 0) AS pickups, count(*) FILTER (change > 0) AS dropoffs,
           sum(change)::BIGINT AS net_cabs
    FROM ends
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_cabs) OVER (PARTITION BY location_id, flow_date ORDER BY flow_hour))::BIGINT AS net_so_far FROM flows
