-- The five hundred latest trips.
SELECT * EXCLUDE (place) FROM ${trips_by_recency} ORDER BY place LIMIT 500
