-- The coordinate layout with each usable point in millionths of a degree; null for an unusable one.
SELECT *, [
    CASE WHEN abs(p[1]) <= 180 AND abs(p[2]) <= 90 AND p[1] <> 0 AND p[2] <> 0
         THEN [(degrees::VARCHAR::DECIMAL(18, 6) * 1000000)::BIGINT FOR degrees IN p] END
    FOR p IN [[pickup_longitude, pickup_latitude], [dropoff_longitude, dropoff_latitude]]
] AS points, points[1] AS pickup, points[2] AS dropoff
FROM geo_trips
