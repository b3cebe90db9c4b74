-- The pairs of coarse cells with at least one in five hundred trips.
SELECT floor(pickup[1] / 10000)::INT AS from_x, floor(pickup[2] / 10000)::INT AS from_y,
       floor(dropoff[1] / 10000)::INT AS to_x, floor(dropoff[2] / 10000)::INT AS to_y, count(*) AS trips
FROM ${usable_points}
WHERE pickup IS NOT NULL AND dropoff IS NOT NULL
GROUP BY from_x, from_y, to_x, to_y
QUALIFY trips * 500 >= sum(trips) OVER ()
