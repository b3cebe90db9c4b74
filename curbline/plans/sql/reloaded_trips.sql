-- The stored trips that repeat a trip of an earlier load.
SELECT id, pickup_dt, total_amount, inserted_at, first_value(id) OVER copies AS kept_id
FROM stored_trips
WHERE inserted_at IS NOT NULL
WINDOW copies AS (
    PARTITION BY pickup_dt, dropoff_dt, pickup_location, dropoff_location, trip_distance, trip_duration_mins,
                 fare_amount, tip_amount, total_amount, passenger_count, pickup_date, pickup_hour
    ORDER BY inserted_at, id
)
QUALIFY inserted_at > first_value(inserted_at) OVER copies
