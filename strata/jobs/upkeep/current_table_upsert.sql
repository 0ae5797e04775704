-- Each live customer's newest row after the waiting batch, and what the batch did to it.
WITH target AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
        __data_loaded_at
    FROM stg_customer
    WHERE __is_active = 1
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY modified_at DESC, __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC,
            segment DESC, parent_id DESC, balance DESC, notes DESC
    ) = 1
), winners AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at
    FROM (
        SELECT * FROM target
        UNION ALL BY NAME
        SELECT *
        FROM raw_customer
        WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_customer), '-infinity')
    )
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY modified_at DESC, __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC,
            segment DESC, parent_id DESC, balance DESC, notes DESC
    ) = 1
)
SELECT w.*,
    CASE WHEN t.customer_id IS NULL THEN 'inserted'
        WHEN (w.full_name, w.email, w.phone, w.city, w.segment, w.parent_id, w.balance, w.notes, w.modified_at)
            IS DISTINCT FROM
            (t.full_name, t.email, t.phone, t.city, t.segment, t.parent_id, t.balance, t.notes, t.modified_at)
            THEN 'updated'
        ELSE 'unchanged' END AS action
FROM winners w
LEFT JOIN target t ON t.customer_id = w.customer_id
WHERE NOT EXISTS (
    SELECT 1 FROM raw_customer r
    WHERE r.customer_id = w.customer_id AND r.deleted_at <= TIMESTAMP '2024-07-01'
        AND (w.modified_at IS NULL OR r.deleted_at >= w.modified_at)
)
