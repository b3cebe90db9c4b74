-- The messages that are no clean trip, with every rule that they break.
SELECT log_partition, log_offset, sent_at, pickup_dt IS NULL AS bad_pickup, dropoff_dt IS NULL AS bad_dropoff,
       coalesce(fare_amount <= 0, true) AS bad_fare,
       coalesce(trip_distance <= 0 OR trip_distance >= 200, true) AS bad_distance,
       coalesce(passenger_count NOT BETWEEN 1 AND 6, true) AS bad_passengers
FROM ${judged_messages}
WHERE NOT is_clean
