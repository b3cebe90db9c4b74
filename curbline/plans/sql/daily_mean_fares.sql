-- Each date's mean of the hourly mean fares, unrounded and in cents.
SELECT pickup_date, unrounded, avg_fare
FROM (SELECT pickup_date, avg(avg_fare::DOUBLE) AS unrounded FROM stored_hours GROUP BY pickup_date)
JOIN ${stored_days} USING (pickup_date)
