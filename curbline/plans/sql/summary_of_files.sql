-- The daily summary that the trip files lead to.
WITH raw_trips AS ${published_lines}, trips AS (FROM ${judged_trips} WHERE is_clean), hours AS ${hourly_measures}
FROM ${daily_measures} ORDER BY pickup_date DESC LIMIT 30
