-- The trips with a partner on their route within five minutes, found by comparing pairs.
WITH trips AS ${trips_between_zones}, partners AS (
    SELECT a.id, a.pickup_location, count(b.id) AS n
    FROM trips AS a LEFT JOIN trips AS b
      ON a.pickup_location = b.pickup_location AND a.dropoff_location = b.dropoff_location
     AND b.pickup_dt BETWEEN a.pickup_dt - INTERVAL 300 SECONDS AND a.pickup_dt + INTERVAL 300 SECONDS
     AND (a.pickup_dt, a.dropoff_dt) <> (b.pickup_dt, b.dropoff_dt)
    GROUP BY ALL
)
SELECT pickup_location, count(*) AS trips, count(*) FILTER (n > 0) AS shareable, (sum(n) // 2)::BIGINT AS partner_pairs
FROM partners
GROUP BY pickup_location
