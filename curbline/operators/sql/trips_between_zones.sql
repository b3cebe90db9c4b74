-- The stored trips that start and end in a mapped zone.
FROM stored_trips
WHERE pickup_location IN (SELECT location_id FROM ${mapped_zones})
  AND dropoff_location IN (SELECT location_id FROM ${mapped_zones})
