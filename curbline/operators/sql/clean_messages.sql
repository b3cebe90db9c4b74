-- The clean trips of the log.
FROM ${judged_messages} WHERE is_clean
