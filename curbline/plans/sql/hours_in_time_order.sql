-- All hourly rows, numbered in time order.
SELECT row_number() OVER (ORDER BY pickup_date, pickup_hour, id) AS row_no, * EXCLUDE (pickup_location, inserted_at)
FROM stored_hours
ORDER BY row_no
