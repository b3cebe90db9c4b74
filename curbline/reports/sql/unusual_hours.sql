-- The hours more than five median deviations from the median of their weekday and hour.
WITH usual AS (
    SELECT pickup_date, pickup_hour, trips,
           median(trips::DOUBLE) OVER (PARTITION BY isodow(pickup_date), pickup_hour) AS usual_trips
    FROM ${full_days}
)
SELECT *, median(abs(trips - usual_trips)) OVER (PARTITION BY isodow(pickup_date), pickup_hour) AS spread,
       (trips - usual_trips) / greatest(spread, 1) AS score
FROM usual
QUALIFY abs(score) > 5
