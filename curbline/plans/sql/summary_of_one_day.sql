-- The daily measures of 30 December.
FROM ${stored_days} WHERE pickup_date = '2016-12-30'
