-- The hourly rows of hour 0.
FROM stored_hours WHERE pickup_hour = 0
