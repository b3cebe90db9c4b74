-- One row per stored date and hour.
WITH contributions AS ${stored_contributions}, sources AS (
    SELECT pickup_date, pickup_hour, count(*) AS source_rows, max(inserted_at) AS last_inserted_at
    FROM stored_hours
    GROUP BY ALL
)
FROM ${weighted_measures} JOIN sources USING (pickup_date, pickup_hour)
