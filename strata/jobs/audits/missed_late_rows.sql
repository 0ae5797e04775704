-- The customer states loaded up to the mark that no version has.
SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
    min(__data_loaded_at) AS first_loaded_at, count(*) AS copies
FROM raw_customer r
WHERE __data_loaded_at <= (SELECT max(__data_loaded_at) FROM stg_customer)
    AND NOT EXISTS (
        SELECT 1 FROM stg_customer s
        WHERE s.customer_id IS NOT DISTINCT FROM r.customer_id
            AND s.full_name IS NOT DISTINCT FROM r.full_name
            AND s.email IS NOT DISTINCT FROM r.email
            AND s.phone IS NOT DISTINCT FROM r.phone
            AND s.city IS NOT DISTINCT FROM r.city
            AND s.segment IS NOT DISTINCT FROM r.segment
            AND s.parent_id IS NOT DISTINCT FROM r.parent_id
            AND s.balance IS NOT DISTINCT FROM r.balance
            AND s.notes IS NOT DISTINCT FROM r.notes
            AND s.modified_at IS NOT DISTINCT FROM r.modified_at
    )
GROUP BY ALL
