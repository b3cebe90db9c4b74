-- The daily measures of the whole hourly table.
WITH hours AS (FROM stored_hours)
FROM ${daily_measures}
