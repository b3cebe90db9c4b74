-- The lines that have pickup text and a fare.
FROM ${line_records} WHERE pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL
