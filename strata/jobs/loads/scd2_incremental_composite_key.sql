-- The stock history after merging the waiting rows and hard deletes.
WITH batch AS (
    SELECT site_code, bin_code, sku, on_hand, reserved, stock_state,
        max(deleted_at) AS deleted_at, max(__data_loaded_at) AS __data_loaded_at,
        last(__source_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __source_name,
        last(__entity_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __entity_name,
        list(deleted_at) AS sent_with
    FROM raw_stock
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_stock), '-infinity')
    GROUP BY site_code, bin_code, sku, on_hand, reserved, stock_state
), chained AS (
    SELECT *, struct_pack(site_code, bin_code, sku, on_hand, reserved, stock_state) AS tracked,
        row_number() OVER (
            PARTITION BY site_code, bin_code, sku
            ORDER BY is_stored DESC, arrived_at NULLS FIRST, on_hand NULLS FIRST, reserved NULLS FIRST,
                stock_state NULLS FIRST, deleted_at NULLS FIRST, __data_loaded_at NULLS FIRST,
                __source_name NULLS FIRST, __entity_name NULLS FIRST, __effective_to_date NULLS FIRST
        ) AS place
    FROM (
        SELECT *, true AS is_stored, __effective_from_date AS arrived_at FROM stg_stock WHERE __is_active = 1
        UNION ALL BY NAME
        SELECT *, false AS is_stored, __data_loaded_at AS arrived_at, __data_loaded_at AS __effective_from_date
        FROM batch
    )
), changed AS (
    SELECT * FROM chained
    QUALIFY is_stored
        OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY site_code, bin_code, sku ORDER BY place)
), started AS (
    SELECT *, max(__effective_from_date) OVER (PARTITION BY site_code, bin_code, sku ORDER BY place) AS starts_at
    FROM changed
), linked AS (
    SELECT *, lead(starts_at) OVER versions AS next_start, lead(place) OVER versions IS NULL AS is_last
    FROM started
    WINDOW versions AS (PARTITION BY site_code, bin_code, sku ORDER BY place)
), deletes AS (
    SELECT site_code, bin_code, sku, max(deleted_at) AS delete_time
    FROM raw_stock
    WHERE deleted_at <= TIMESTAMP '2024-07-01'
        AND deleted_at > (
            SELECT coalesce(max(deleted_at), TIMESTAMP '1900-01-01')
            FROM stg_stock
            WHERE deleted_at::DATE <> '9999-12-01'
        )
    GROUP BY site_code, bin_code, sku
), merged AS (
    SELECT v.*,
        CASE WHEN place = max(place) FILTER (
            is_stored OR starts_at IS NULL OR starts_at <= delete_time OR list_contains(sent_with, delete_time)
        )
            OVER (PARTITION BY v.site_code, v.bin_code, v.sku) THEN delete_time END AS closed_at
    FROM linked v
    LEFT JOIN deletes d ON v.site_code IS NOT DISTINCT FROM d.site_code
        AND v.bin_code IS NOT DISTINCT FROM d.bin_code
        AND v.sku IS NOT DISTINCT FROM d.sku
), history AS (
    SELECT site_code, bin_code, sku, on_hand, reserved, stock_state, coalesce(closed_at, deleted_at) AS deleted_at,
        __source_name, __entity_name, __data_loaded_at,
        starts_at AS __effective_from_date,
        CASE WHEN closed_at IS NOT NULL THEN greatest(starts_at, closed_at)
            WHEN is_last THEN TIMESTAMP '9999-12-01'
            ELSE greatest(starts_at, next_start - INTERVAL 1 MINUTE) END AS __effective_to_date,
        (is_last AND closed_at IS NULL)::INTEGER AS __is_active
    FROM merged
    UNION ALL BY NAME
    SELECT * FROM stg_stock WHERE __is_active <> 1
)
SELECT * REPLACE (
    strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at,
    strftime(__effective_to_date, '%Y-%m-%d %H:%M:%S.%f') AS __effective_to_date
)
FROM history
