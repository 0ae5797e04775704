-- Each customer's latest row, closed if its delete is due.
SELECT * REPLACE (strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at),
    modified_at AS __effective_from_date,
    strftime(
        CASE
            WHEN deleted_at <= TIMESTAMP '2024-07-01' THEN greatest(deleted_at, modified_at)
            ELSE TIMESTAMP '9999-12-01'
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    CASE WHEN deleted_at <= TIMESTAMP '2024-07-01' THEN 0 ELSE 1 END AS __is_active
FROM raw_customer
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY modified_at DESC, __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC,
        segment DESC, parent_id DESC, balance DESC, notes DESC, deleted_at DESC, __source_name DESC,
        __entity_name DESC
) = 1
