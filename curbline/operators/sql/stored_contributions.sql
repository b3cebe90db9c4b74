-- What each stored hourly row adds to its hour. "amounts" holds fare, tip, distance, seconds and passengers.
SELECT {pickup_date: pickup_date, pickup_hour: pickup_hour} AS grp, trip_count AS weight,
       total_revenue::DECIMAL(24, 9) AS revenue,
       [avg_fare, avg_tip, avg_distance, avg_duration_mins * 60, avg_passengers]::DECIMAL(24, 9)[] AS amounts
FROM stored_hours
