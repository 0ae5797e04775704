-- Each history's marks and the source rows above them.
WITH marks AS (
    SELECT 'stg_customer' AS sink_table, max(__data_loaded_at) AS load_mark,
        coalesce(max(deleted_at) FILTER (deleted_at::DATE <> '9999-12-01'), TIMESTAMP '1900-01-01') AS delete_mark
    FROM stg_customer
    UNION ALL
    SELECT 'stg_stock', max(__data_loaded_at),
        coalesce(max(deleted_at) FILTER (deleted_at::DATE <> '9999-12-01'), TIMESTAMP '1900-01-01')
    FROM stg_stock
    UNION ALL SELECT 'stg_subscription', max(__data_loaded_at), NULL FROM stg_subscription
    UNION ALL SELECT 'stg_product', max(__data_loaded_at), NULL FROM stg_product
), source_rows AS (
    SELECT 'stg_customer' AS sink_table, __data_loaded_at, deleted_at FROM raw_customer
    UNION ALL SELECT 'stg_stock', __data_loaded_at, deleted_at FROM raw_stock
    UNION ALL SELECT 'stg_subscription', __data_loaded_at, NULL FROM raw_subscription
    UNION ALL SELECT 'stg_product', __data_loaded_at, NULL FROM raw_product
)
SELECT sink_table, load_mark, count(*) FILTER (__data_loaded_at > coalesce(load_mark, '-infinity')) AS pending_rows,
    delete_mark,
    CASE
        WHEN delete_mark IS NOT NULL
            THEN count(*) FILTER (deleted_at > delete_mark AND deleted_at <= TIMESTAMP '2024-07-01')
    END AS pending_deletes
FROM marks
LEFT JOIN source_rows USING (sink_table)
GROUP BY sink_table, load_mark, delete_mark
