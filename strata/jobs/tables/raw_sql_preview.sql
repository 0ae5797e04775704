-- The ten most recently loaded raw products.
SELECT * FROM raw_product
ORDER BY __data_loaded_at DESC, sku NULLS FIRST, title NULLS FIRST, category NULLS FIRST,
    list_price NULLS FIRST, eco_label NULLS FIRST, modified_at NULLS FIRST, __source_name, __entity_name
LIMIT 10
