-- The clean trips of the coordinate layout, each with its original row as "source".
WITH records AS ${coordinate_layout_fields}, raw_trips AS ${finite_records}
FROM ${judged_trips} WHERE is_clean
