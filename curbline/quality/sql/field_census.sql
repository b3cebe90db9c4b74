-- Every field name that occurs in a payload, how often, and from when to when.
WITH documents AS (
    SELECT sent_at, try_cast(try(decode(payload)) AS JSON) AS doc FROM trip_messages
)
SELECT entry.key AS field_name,
       field_name IN ('pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance', 'pickup_location',
                      'dropoff_location', 'fare_amount', 'tip_amount', 'total_amount') AS is_known,
       count(*) AS occurrences, count(*) FILTER (entry.type = 'NULL') AS null_values,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (FROM documents WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS entry
GROUP BY field_name
