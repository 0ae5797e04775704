-- Each stock key's last loaded row, closed if its delete is due.
SELECT * REPLACE (strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at),
    __data_loaded_at AS __effective_from_date,
    strftime(
        CASE
            WHEN deleted_at <= TIMESTAMP '2024-07-01' THEN greatest(deleted_at, __data_loaded_at)
            ELSE TIMESTAMP '9999-12-01'
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    CASE WHEN deleted_at <= TIMESTAMP '2024-07-01' THEN 0 ELSE 1 END AS __is_active
FROM raw_stock
QUALIFY row_number() OVER (
    PARTITION BY site_code, bin_code, sku
    ORDER BY __data_loaded_at DESC, on_hand DESC, reserved DESC, stock_state DESC, deleted_at DESC,
        __source_name DESC, __entity_name DESC
) = 1
