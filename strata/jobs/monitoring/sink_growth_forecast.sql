-- The least-squares line through each sink's logged sizes, and its value on 1 July 2024.
WITH sizes AS (
    SELECT *, (epoch_us(log_date) - epoch_us(TIMESTAMP '2024-07-01')) / 86400e6 AS days
    FROM (SELECT DISTINCT * FROM staging_log)
    WHERE status = 'Success' AND row_count IS NOT NULL
)
SELECT sink_schema, sink_table, count(*) AS points,
    regr_slope(row_count, days) AS rows_per_day, regr_intercept(row_count, days) AS forecast_rows
FROM sizes
GROUP BY sink_schema, sink_table
HAVING count(DISTINCT log_date) > 1
