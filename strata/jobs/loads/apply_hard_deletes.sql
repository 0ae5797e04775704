-- The stock history with the active rows of deleted keys closed.
WITH deletes AS (
    SELECT site_code, bin_code, sku, max(deleted_at) AS delete_time
    FROM raw_stock
    WHERE deleted_at <= TIMESTAMP '2024-07-01'
        AND deleted_at > (
            SELECT coalesce(max(deleted_at), TIMESTAMP '1900-01-01')
            FROM stg_stock
            WHERE deleted_at::DATE <> '9999-12-01'
        )
    GROUP BY site_code, bin_code, sku
)
SELECT s.* REPLACE (
    strftime(coalesce(delete_time, deleted_at), '%Y-%m-%d %H:%M:%S.%f') AS deleted_at,
    strftime(
        CASE
            WHEN delete_time IS NULL THEN __effective_to_date
            ELSE greatest(__effective_from_date, delete_time)
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    CASE WHEN delete_time IS NULL THEN __is_active ELSE 0 END AS __is_active
)
FROM stg_stock s
LEFT JOIN deletes d ON s.__is_active = 1
    AND s.site_code IS NOT DISTINCT FROM d.site_code
    AND s.bin_code IS NOT DISTINCT FROM d.bin_code
    AND s.sku IS NOT DISTINCT FROM d.sku
