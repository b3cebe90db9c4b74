-- The seven measures of the log's clean trips per hour.
WITH trips AS ${clean_messages}
FROM ${hourly_measures}
