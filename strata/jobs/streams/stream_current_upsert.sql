-- Each customer's newest row, unless a due delete came at or after it.
WITH winners AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at
    FROM raw_customer
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY modified_at DESC, __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC,
            segment DESC, parent_id DESC, balance DESC, notes DESC
    ) = 1
)
SELECT * FROM winners w
WHERE NOT EXISTS (
    SELECT 1 FROM raw_customer r
    WHERE r.customer_id = w.customer_id AND r.deleted_at <= TIMESTAMP '2024-07-01'
        AND (w.modified_at IS NULL OR r.deleted_at >= w.modified_at)
)
