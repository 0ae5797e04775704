-- The stock history as it was before the loads of April.
WITH kept AS (
    SELECT *, __is_active <> 1 AND (deleted_at IS NULL OR deleted_at > TIMESTAMP '2024-04-01')
        AND row_number() OVER (
            PARTITION BY site_code, bin_code, sku
            ORDER BY __data_loaded_at DESC, __effective_from_date DESC, on_hand DESC, reserved DESC,
                stock_state DESC, deleted_at DESC, __source_name DESC, __entity_name DESC,
                __effective_to_date DESC, __is_active DESC
        ) = 1 AS reopen
    FROM (SELECT DISTINCT * FROM stg_stock WHERE __data_loaded_at <= TIMESTAMP '2024-04-01')
)
SELECT * EXCLUDE (reopen) REPLACE (
    strftime(
        CASE WHEN reopen AND deleted_at IS NOT NULL THEN TIMESTAMP '9999-12-01' ELSE deleted_at END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS deleted_at,
    strftime(
        CASE WHEN reopen THEN TIMESTAMP '9999-12-01' ELSE __effective_to_date END, '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    CASE WHEN reopen THEN 1 ELSE __is_active END AS __is_active
)
FROM kept
