-- The live and the cold trips per day once those before the cutoff have expired.
SELECT if(pickup_dt < '2017-02-18', 'cold', 'live') AS tier, pickup_dt::DATE AS trip_date, count(*) AS trips,
       min(id) AS first_id, max(id) AS last_id, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM stored_trips
GROUP BY ALL
