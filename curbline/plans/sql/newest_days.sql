-- The daily measures of the latest 30 dates with data.
FROM ${stored_days} ORDER BY pickup_date DESC LIMIT 30
