-- A thousand hourly rows, newest date first.
FROM stored_hours ORDER BY pickup_date DESC, pickup_hour, id LIMIT 1000
