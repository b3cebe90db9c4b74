-- The typed trips with one load time.
SELECT *, TIMESTAMP '2017-04-07 04:00:00' AS inserted_at FROM ${typed_trips}
