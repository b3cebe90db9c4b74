-- Trips and revenue by weekday and hour.
WITH hours AS (
    SELECT *, isodow(pickup_date)::INT AS weekday_no,
           count(DISTINCT pickup_date) OVER (PARTITION BY weekday_no) AS day_count
    FROM stored_hours
)
SELECT weekday_no, pickup_hour, day_count, coalesce(sum(trip_count), 0)::BIGINT AS trips,
       coalesce(sum(total_revenue), 0)::DECIMAL(22, 2) AS revenue, trips / day_count AS avg_trips
FROM hours
GROUP BY weekday_no, pickup_hour, day_count
