-- The trips stored under 10 March.
FROM stored_trips WHERE pickup_date = '2017-03-10'
