-- What becomes of every archived row, with the stored ones by date and pickup zone.
WITH coordinate_trips AS ${clean_coordinate_trips}, zone_layout_trips AS ${clean_zone_trips},
holders AS ${point_zones}, clean AS (
    SELECT pickup_date, a.location_id AS pickup_location, b.location_id AS dropoff_location, total_amount,
           [fare_amount, tip_amount, total_amount, trip_duration_mins] AS amounts
    FROM coordinate_trips
    LEFT JOIN holders AS a ON a.x = source.pickup_longitude AND a.y = source.pickup_latitude
    LEFT JOIN holders AS b ON b.x = source.dropoff_longitude AND b.y = source.dropoff_latitude
    UNION ALL
    SELECT pickup_date, source.pulocationid, source.dolocationid, total_amount,
           [fare_amount, tip_amount, total_amount, trip_duration_mins]
    FROM zone_layout_trips
), stored AS (
    FROM clean
    WHERE list_bool_and([amount IS NULL OR try_cast(amount::VARCHAR AS DECIMAL(8, 2)) IS NOT NULL FOR amount IN amounts])
), set_aside AS (
    SELECT 'oversized' AS outcome, (SELECT count(*) FROM clean) - (SELECT count(*) FROM stored) AS trips
    UNION ALL
    SELECT 'rejected',
           (SELECT count(*) FROM geo_trips) + (SELECT count(*) FROM zone_trips) - (SELECT count(*) FROM clean)
)
SELECT 'stored' AS outcome, pickup_date, pickup_location, count(*) AS trips, count(dropoff_location) AS with_dropoff,
       sum(try_cast(total_amount::VARCHAR AS DECIMAL(8, 2)))::DECIMAL(22, 2) AS revenue,
       (sum(count(*)) OVER (PARTITION BY pickup_date))::BIGINT AS day_trips
FROM stored
GROUP BY pickup_date, pickup_location
UNION ALL BY NAME
FROM set_aside WHERE trips > 0
