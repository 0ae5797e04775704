-- The product history after merging the waiting rows; unreadable change times are null.
WITH batch AS (
    SELECT sku, title, category, list_price, modified_at,
        max(__data_loaded_at) AS __data_loaded_at,
        last(__source_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __source_name,
        last(__entity_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __entity_name
    FROM raw_product
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_product), '-infinity')
    GROUP BY sku, title, category, list_price, modified_at
), chained AS (
    SELECT *, struct_pack(sku, title, category, list_price, modified_at) AS tracked,
        row_number() OVER (
            PARTITION BY sku
            ORDER BY is_stored DESC, arrived_at NULLS FIRST,
                CASE
                    WHEN regexp_full_match(modified_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN try_strptime(modified_at, '%Y-%m-%d %H:%M:%S')
                END NULLS FIRST,
                title NULLS FIRST, category NULLS FIRST,
                list_price NULLS FIRST, modified_at NULLS FIRST, __data_loaded_at NULLS FIRST,
                __source_name NULLS FIRST, __entity_name NULLS FIRST, __effective_to_date NULLS FIRST
        ) AS place
    FROM (
        SELECT *, true AS is_stored, __effective_from_date AS arrived_at FROM stg_product WHERE __is_active = 1
        UNION ALL BY NAME
        SELECT *, false AS is_stored, __data_loaded_at AS arrived_at,
            CASE
                WHEN regexp_full_match(modified_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(modified_at, '%Y-%m-%d %H:%M:%S')
            END AS __effective_from_date
        FROM batch
    )
), changed AS (
    SELECT * FROM chained
    QUALIFY is_stored OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY sku ORDER BY place)
), started AS (
    SELECT *, max(__effective_from_date) OVER (PARTITION BY sku ORDER BY place) AS starts_at
    FROM changed
), linked AS (
    SELECT *, lead(starts_at) OVER versions AS next_start, lead(place) OVER versions IS NULL AS is_last
    FROM started
    WINDOW versions AS (PARTITION BY sku ORDER BY place)
), history AS (
    SELECT sku, title, category, list_price, modified_at, __data_loaded_at, __source_name, __entity_name,
        starts_at AS __effective_from_date,
        CASE WHEN is_last THEN TIMESTAMP '9999-12-01'
            ELSE greatest(starts_at, next_start - INTERVAL 1 MINUTE) END AS __effective_to_date,
        is_last::INTEGER AS __is_active
    FROM linked
    UNION ALL BY NAME
    SELECT * FROM stg_product WHERE __is_active <> 1
)
SELECT * REPLACE (strftime(__effective_to_date, '%Y-%m-%d %H:%M:%S.%f') AS __effective_to_date)
FROM history
