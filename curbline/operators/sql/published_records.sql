-- The messages that the rows of "records" become.
SELECT * EXCLUDE (source) REPLACE (nullif(dropoff_datetime, '') AS dropoff_datetime)
FROM ${finite_records}
WHERE pickup_datetime <> '' AND fare_amount > 0
