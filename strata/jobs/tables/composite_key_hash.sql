-- Both one-column forms of each stock key.
SELECT DISTINCT site_code, bin_code, sku,
    md5(site_code || bin_code || sku) AS primary_key,
    sha256(coalesce(length(site_code) || ':' || site_code, '-')
        || coalesce(length(bin_code) || ':' || bin_code, '-')
        || coalesce(length(sku) || ':' || sku, '-')) AS safe_key
FROM raw_stock
