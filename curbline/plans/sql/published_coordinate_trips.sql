-- The trips that the coordinate layout puts into the log.
WITH records AS ${coordinate_layout_fields}
FROM ${published_records}
