-- The whole trip table.
FROM stored_trips
