-- The seven measures of "contributions" per group. Means are rounded to cents in whole-number arithmetic.
WITH sums AS (
    SELECT grp, place, sum((amount * 1000000000)::HUGEINT * weight) AS total,
           sum(weight) * if(place = 4, 60, 1) * 10000000 AS divisor
    FROM contributions, unnest(amounts) WITH ORDINALITY AS each_amount(amount, place)
    WHERE amount IS NOT NULL AND weight > 0
    GROUP BY grp, place
), means AS (
    SELECT grp, map_from_entries(list((
               place, ((sign(total) * ((2 * abs(total) + divisor) // (2 * divisor)))::BIGINT * 0.01)::DECIMAL(8, 2)
           ))) AS mean
    FROM sums
    GROUP BY grp
), totals AS (
    SELECT grp, sum(weight)::BIGINT AS trip_count, round(sum(revenue), 2)::DECIMAL(22, 2) AS revenue
    FROM contributions
    GROUP BY grp
)
SELECT unnest(grp), trip_count, mean[1] AS avg_fare, mean[2] AS avg_tip, mean[3] AS avg_distance,
       mean[4] AS avg_duration_mins, revenue::DECIMAL(12, 2) AS total_revenue, mean[5]::DECIMAL(4, 2) AS avg_passengers
FROM totals LEFT JOIN means USING (grp)
