-- The stock keys whose parts, run together, read like those of another key.
WITH counted AS (
    SELECT site_code, bin_code, sku, md5(site_code || bin_code || sku) AS primary_key,
        count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS stored_rows
    FROM (
        SELECT site_code, bin_code, sku, true AS is_raw FROM raw_stock
        UNION ALL
        SELECT site_code, bin_code, sku, false FROM stg_stock
    )
    GROUP BY site_code, bin_code, sku
)
SELECT site_code, bin_code, sku, primary_key, count(*) OVER (PARTITION BY primary_key) AS sharing_keys, raw_rows,
    stored_rows
FROM counted
WHERE primary_key IS NOT NULL
QUALIFY sharing_keys > 1
