-- The customer versions that held at noon on 15 March 2024.
SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
    __effective_from_date
FROM stg_customer
WHERE customer_id IS NOT NULL AND __effective_from_date <= TIMESTAMP '2024-03-15 12:00:00'
    AND TIMESTAMP '2024-03-15 12:00:00' < __effective_to_date + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY __effective_from_date DESC, __data_loaded_at DESC, full_name DESC, email DESC, phone DESC,
        city DESC, segment DESC, parent_id DESC, balance DESC, notes DESC, modified_at DESC
) = 1
