-- Refunds and the charges that they cancel.
SELECT *, least(charges, refunds) AS matched, matched * fare_amount AS refunded_fare
FROM (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(t.fare_amount) AS fare_amount,
           count(*) FILTER (t.fare_amount > 0) AS charges, count(*) FILTER (t.fare_amount < 0) AS refunds
    FROM zone_trips AS t
    WHERE isfinite(t.fare_amount)
    GROUP BY ALL
)
WHERE refunds > 0
