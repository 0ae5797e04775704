-- The customer deletes above the history's delete mark that are due.
SELECT customer_id, max(deleted_at) AS deleted_at, count(*) AS feed_rows,
    EXISTS (
        SELECT 1 FROM stg_customer s WHERE __is_active = 1 AND s.customer_id IS NOT DISTINCT FROM r.customer_id
    ) AS has_active_row
FROM raw_customer r
WHERE deleted_at <= TIMESTAMP '2024-07-01'
    AND deleted_at > (
        SELECT coalesce(max(deleted_at), TIMESTAMP '1900-01-01')
        FROM stg_customer
        WHERE deleted_at::DATE <> '9999-12-01'
    )
GROUP BY customer_id
