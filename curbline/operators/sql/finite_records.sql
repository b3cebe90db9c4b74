-- The rows of "records" with null for non-finite numbers, and passengers truncated.
SELECT * REPLACE (
    try_cast(trunc(passenger_count) AS INT) AS passenger_count,
    if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
    if(isfinite(pickup_location), pickup_location, NULL) AS pickup_location,
    if(isfinite(dropoff_location), dropoff_location, NULL) AS dropoff_location,
    if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
    if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
    if(isfinite(total_amount), total_amount, NULL) AS total_amount
)
FROM records
