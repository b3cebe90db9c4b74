-- The clean trips of the zone layout, each with its original row as "source".
WITH records AS ${zone_layout_fields}, raw_trips AS ${finite_records}
FROM ${judged_trips} WHERE is_clean
