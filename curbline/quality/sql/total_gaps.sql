-- How far billed totals are from the sum of their charges, per meter maker.
WITH gaps AS (
    SELECT vendorid, total_amount - list_sum([
               if(isfinite(charge), charge, 0)
               FOR charge IN [fare_amount, extra, tax_amount, tip_amount, tolls_amount, surcharge]
           ]) AS gap
    FROM zone_trips
    WHERE isfinite(total_amount)
)
SELECT vendorid, count(*) AS trips,
       count(*) FILTER (gap > 0.005) AS too_high, count(*) FILTER (gap < -0.005) AS too_low,
       coalesce(sum(gap) FILTER (gap > 0.005), 0) AS excess, coalesce(sum(-gap) FILTER (gap < -0.005), 0) AS shortfall
FROM gaps
GROUP BY vendorid
