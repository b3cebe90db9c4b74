-- The hourly table with the hours that disagree with the trips computed anew from those.
WITH wrong AS ${disagreeing_hours}, trips AS (
    SELECT *, trip_duration_mins * 60 AS duration_secs
    FROM (SELECT * REPLACE (pickup_dt::DATE AS pickup_date, hour(pickup_dt)::INT AS pickup_hour) FROM stored_trips)
    SEMI JOIN wrong USING (pickup_date, pickup_hour)
)
SELECT * EXCLUDE (id, pickup_location, inserted_at), false AS is_rebuilt
FROM stored_hours ANTI JOIN wrong USING (pickup_date, pickup_hour)
UNION ALL
SELECT *, true FROM ${hourly_measures}
