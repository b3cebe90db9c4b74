-- The zones that have a boundary.
FROM city_zones WHERE len(boundary) > 0
