-- The fifty latest trips of each pickup location.
SELECT pickup_location, (row_number() OVER (PARTITION BY pickup_location ORDER BY pickup_dt DESC, id))::INT AS row_no,
       id, pickup_dt, dropoff_dt, dropoff_location, total_amount
FROM stored_trips
QUALIFY row_no <= 50
