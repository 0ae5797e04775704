-- The stock keys whose state differs between the start and the end of the first quarter of 2024.
WITH earlier AS (
    SELECT *, true AS is_there
    FROM stg_stock
    WHERE __effective_from_date <= TIMESTAMP '2024-01-01'
        AND TIMESTAMP '2024-01-01' < __effective_to_date + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY site_code, bin_code, sku
        ORDER BY __effective_from_date DESC, __data_loaded_at DESC, on_hand DESC, reserved DESC,
            stock_state DESC
    ) = 1
), later AS (
    SELECT *, true AS is_there
    FROM stg_stock
    WHERE __effective_from_date <= TIMESTAMP '2024-04-01'
        AND TIMESTAMP '2024-04-01' < __effective_to_date + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY site_code, bin_code, sku
        ORDER BY __effective_from_date DESC, __data_loaded_at DESC, on_hand DESC, reserved DESC,
            stock_state DESC
    ) = 1
)
SELECT coalesce(o.site_code, n.site_code) AS site_code, coalesce(o.bin_code, n.bin_code) AS bin_code,
    coalesce(o.sku, n.sku) AS sku,
    CASE WHEN o.is_there IS NULL THEN 'added' WHEN n.is_there IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.on_hand AS old_on_hand, n.on_hand AS new_on_hand, o.reserved AS old_reserved, n.reserved AS new_reserved,
    o.stock_state AS old_stock_state, n.stock_state AS new_stock_state
FROM earlier o
FULL JOIN later n ON o.site_code IS NOT DISTINCT FROM n.site_code
    AND o.bin_code IS NOT DISTINCT FROM n.bin_code
    AND o.sku IS NOT DISTINCT FROM n.sku
WHERE (
    o.is_there, o.on_hand, o.reserved, o.stock_state
) IS DISTINCT FROM (n.is_there, n.on_hand, n.reserved, n.stock_state)
