-- Tips by way of payment and hour.
SELECT source.payment_type, pickup_hour, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
       avg(tip_amount) AS avg_tip, median(tip_amount / fare_amount) AS median_tip_rate
FROM ${clean_zone_trips}
GROUP BY ALL
