-- The states of one stock key that share a checksum.
WITH states AS (
    SELECT site_code, bin_code, sku, on_hand, reserved, stock_state FROM raw_stock
    UNION
    SELECT site_code, bin_code, sku, on_hand, reserved, stock_state FROM stg_stock
)
SELECT *, count(*) OVER (PARTITION BY site_code, bin_code, sku, row_check_sum) AS sharing_states
FROM (
    SELECT *, md5(concat_ws('|', site_code, bin_code, sku, on_hand, reserved, stock_state)) AS row_check_sum
    FROM states
)
QUALIFY sharing_states > 1
