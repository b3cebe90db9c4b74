-- The hourly table after one load into empty tables.
SELECT pickup_date, pickup_hour, NULL::BIGINT AS pickup_location, * EXCLUDE (pickup_date, pickup_hour) FROM ${log_hours}
