-- The raw stock's tracked columns with their checksum.
SELECT site_code, bin_code, sku, on_hand, reserved, stock_state,
    md5(concat_ws('|', site_code, bin_code, sku, on_hand, reserved, stock_state)) AS row_check_sum
FROM raw_stock
