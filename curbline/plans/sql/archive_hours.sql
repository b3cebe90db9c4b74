-- Unrounded hourly measures of both archive layouts together.
SELECT pickup_date, pickup_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_distance, avg(trip_duration_mins) AS avg_duration_mins,
       sum(total_amount) AS total_revenue, avg(passenger_count) AS avg_passengers
FROM (
    SELECT * EXCLUDE (source) FROM ${clean_coordinate_trips}
    UNION ALL
    SELECT * EXCLUDE (source) FROM ${clean_zone_trips}
)
GROUP BY ALL
