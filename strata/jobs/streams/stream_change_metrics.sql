-- Customer rows per source system and day of change.
SELECT __source_name, modified_at::DATE AS change_day, count(*) AS row_count,
    count(*) FILTER (__data_loaded_at > modified_at + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (customer_id IS NULL) AS null_key_rows,
    max(__data_loaded_at) AS last_loaded_at
FROM raw_customer
GROUP BY ALL
