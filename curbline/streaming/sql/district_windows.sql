-- Clean pickups per district in windows of an hour that begin every quarter hour.
SELECT time_bucket(INTERVAL 15 MINUTES, pickup_dt) - to_minutes(earlier) AS window_start, district,
       count(*) AS trips, sum(passenger_count)::BIGINT AS passengers
FROM ${clean_zone_trips} LEFT JOIN city_zones ON location_id = source.pulocationid,
     unnest([0, 15, 30, 45]) AS shifts(earlier)
GROUP BY ALL
