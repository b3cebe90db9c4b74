-- The five hundred latest trips stored under 10 March.
SELECT * EXCLUDE (place) FROM ${trips_by_recency} WHERE pickup_date = '2017-03-10' ORDER BY place LIMIT 500
