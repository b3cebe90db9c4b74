-- The rows of hour 0, newest date first.
FROM ${midnight_hours} ORDER BY pickup_date DESC, id LIMIT 1000
