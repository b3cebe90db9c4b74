-- The whole hourly table.
FROM stored_hours
