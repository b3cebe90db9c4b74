-- The trip table per date once the log's dates have been replaced.
WITH delivered AS ${typed_trips}, afterwards AS (
    SELECT pickup_date, total_amount,
           if(pickup_date IN (SELECT pickup_date FROM stored_trips), 'replaced', 'added') AS outcome
    FROM delivered
    UNION ALL
    SELECT pickup_date, total_amount, 'kept' FROM stored_trips ANTI JOIN delivered USING (pickup_date)
)
SELECT pickup_date, count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS revenue, outcome
FROM afterwards
GROUP BY ALL
