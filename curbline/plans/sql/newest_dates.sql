-- The latest 30 dates with data.
SELECT DISTINCT pickup_date FROM stored_hours ORDER BY pickup_date DESC LIMIT 30
