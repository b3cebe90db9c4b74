-- The trips that the zone layout puts into the log.
WITH records AS ${zone_layout_fields}
FROM ${published_records}
