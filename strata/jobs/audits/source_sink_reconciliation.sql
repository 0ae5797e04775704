-- Whether each customer's active version agrees with the source up to the last load.
WITH delivered AS (
    SELECT customer_id,
        struct_pack(full_name, email, phone, city, segment, parent_id, balance, notes, modified_at) AS sent,
        deleted_at <= (SELECT max(__data_loaded_at) FROM stg_customer) AS is_deleted
    FROM raw_customer
    WHERE customer_id IS NOT NULL AND __data_loaded_at <= (SELECT max(__data_loaded_at) FROM stg_customer)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY modified_at DESC, __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC,
            segment DESC, parent_id DESC, balance DESC, notes DESC, deleted_at DESC
    ) = 1
), active AS (
    SELECT customer_id, count(*) AS copies,
        first(struct_pack(full_name, email, phone, city, segment, parent_id, balance, notes, modified_at)) AS kept
    FROM stg_customer
    WHERE customer_id IS NOT NULL AND __is_active = 1
    GROUP BY customer_id
)
SELECT customer_id, coalesce(copies, 0) AS active_rows,
    CASE WHEN copies > 1 THEN 'several_active'
        WHEN delivered.customer_id IS NULL THEN 'not_in_source'
        WHEN is_deleted AND copies IS NULL THEN 'deleted'
        WHEN is_deleted THEN 'delete_missed'
        WHEN copies IS NULL THEN 'not_in_sink'
        WHEN sent IS DISTINCT FROM kept THEN 'differs'
        ELSE 'agrees' END AS verdict
FROM delivered FULL JOIN active USING (customer_id)
