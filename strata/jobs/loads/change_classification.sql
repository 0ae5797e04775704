-- The waiting stock rows, collapsed and compared with the active versions.
WITH batch AS (
    SELECT site_code, bin_code, sku, on_hand, reserved, stock_state, count(*) AS copies,
        max(__data_loaded_at) AS __data_loaded_at
    FROM raw_stock
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_stock), '-infinity')
    GROUP BY site_code, bin_code, sku, on_hand, reserved, stock_state
), active AS (
    SELECT * FROM stg_stock WHERE __is_active = 1
)
SELECT *,
    CASE WHEN EXISTS (
        SELECT 1
        FROM active a
        WHERE a.site_code IS NOT DISTINCT FROM b.site_code
            AND a.bin_code IS NOT DISTINCT FROM b.bin_code
            AND a.sku IS NOT DISTINCT FROM b.sku
            AND a.on_hand IS NOT DISTINCT FROM b.on_hand
            AND a.reserved IS NOT DISTINCT FROM b.reserved
            AND a.stock_state IS NOT DISTINCT FROM b.stock_state
    )
        THEN 'unchanged'
    WHEN EXISTS (
        SELECT 1
        FROM active a
        WHERE a.site_code IS NOT DISTINCT FROM b.site_code
            AND a.bin_code IS NOT DISTINCT FROM b.bin_code
            AND a.sku IS NOT DISTINCT FROM b.sku
    )
        THEN 'updated'
    ELSE 'new' END AS change
FROM batch b
