-- The nine fields of each message, by offset.
SELECT * EXCLUDE (sent_at) FROM ${decoded_messages}
