-- The lowest zone that holds each usable point, found by testing it against every edge near it.
WITH trips AS ${usable_points}, points AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y FROM trips WHERE pickup IS NOT NULL
    UNION
    SELECT dropoff_longitude, dropoff_latitude FROM trips WHERE dropoff IS NOT NULL
), edges AS (
    SELECT location_id, corner.lon AS x1, corner.lat AS y1,
           boundary[place % len(boundary) + 1].lon AS x2, boundary[place % len(boundary) + 1].lat AS y2
    FROM city_zones, unnest(boundary) WITH ORDINALITY AS corners(corner, place)
    WHERE len(boundary) >= 3 AND list_bool_and([(isfinite(c.lon) AND isfinite(c.lat)) IS TRUE FOR c IN boundary])
), holders AS (
    SELECT x, y, location_id
    FROM points JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
        OR bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2) AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
)
SELECT x, y, min(location_id) AS location_id FROM holders GROUP BY ALL
