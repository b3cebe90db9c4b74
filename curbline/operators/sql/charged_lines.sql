-- The lines that become messages.
FROM ${complete_lines} WHERE fare_amount > 0
