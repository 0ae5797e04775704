-- Each product's latest row by readable change time; no stored row survives.
SELECT *,
    CASE
        WHEN regexp_full_match(modified_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(modified_at, '%Y-%m-%d %H:%M:%S')
    END AS __effective_from_date,
    '9999-12-01 00:00:00.000000' AS __effective_to_date, 1 AS __is_active
FROM raw_product
QUALIFY row_number() OVER (
    PARTITION BY sku
    ORDER BY __effective_from_date DESC, __data_loaded_at DESC, title DESC, category DESC, list_price DESC,
        eco_label DESC, modified_at DESC, __source_name DESC, __entity_name DESC
) = 1
