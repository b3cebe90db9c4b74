-- Rows and revenue per table, load and date after the three loads. The ids are the database's own choice.
SELECT table_name, load_no, pickup_date, count(*) AS row_count, count(*) AS stamped_rows,
       sum(amount)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT 'clean_trips' AS table_name, 1 AS load_no, pickup_date, total_amount AS amount FROM stored_trips
    UNION ALL SELECT 'hourly_aggregates', 1, pickup_date, total_revenue FROM stored_hours
    UNION ALL SELECT 'clean_trips', 2, pickup_date, total_amount FROM ${typed_messages}
    UNION ALL SELECT 'hourly_aggregates', 2, pickup_date, total_revenue FROM ${log_hours}
    UNION ALL SELECT 'clean_trips', 3, NULL, NULL
    UNION ALL SELECT 'hourly_aggregates', 3, DATE '2000-01-01', NULL
)
GROUP BY ALL
