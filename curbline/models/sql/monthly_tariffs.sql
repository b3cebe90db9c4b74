-- Each month's least-squares tariff, by regressing distance out of duration and fare first.
WITH points AS (
    SELECT date_trunc('month', pickup_dt)::DATE AS month_start, trip_distance::DOUBLE AS miles,
           trip_duration_mins::DOUBLE AS mins, fare_amount::DOUBLE AS fare
    FROM stored_trips
    WHERE fare_amount IS NOT NULL AND trip_duration_mins BETWEEN 1 AND 180
      AND trip_distance * 60 <= 100 * trip_duration_mins
), apart AS (
    SELECT *, mins - miles * regr_slope(mins, miles) OVER (PARTITION BY month_start) AS own_mins FROM points
), timed AS (
    SELECT *, CASE WHEN count(*) OVER same_month >= 30 AND var_pop(own_mins) OVER same_month BETWEEN 1e-12 AND 1e12
                   THEN regr_slope(fare, own_mins) OVER same_month END AS per_minute
    FROM apart
    WINDOW same_month AS (PARTITION BY month_start)
), priced AS (
    SELECT *, regr_slope(fare - per_minute * mins, miles) OVER (PARTITION BY month_start) AS per_mile FROM timed
)
SELECT month_start, count(*) AS trips, avg(fare - per_mile * miles - per_minute * mins) AS base_fare,
       any_value(per_mile) AS per_mile, any_value(per_minute) AS per_minute,
       stddev_pop(fare - per_mile * miles - per_minute * mins) AS rmse
FROM priced
GROUP BY month_start
