-- The number of messages in the log.
SELECT count(*) AS messages FROM trip_messages
