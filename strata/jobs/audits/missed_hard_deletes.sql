-- The active customers whose latest delete up to the delete mark is not before their last start.
WITH deletes AS (
    SELECT customer_id, max(deleted_at) AS missed_delete_at
    FROM raw_customer
    WHERE deleted_at <= (
        SELECT coalesce(max(deleted_at), TIMESTAMP '1900-01-01')
        FROM stg_customer
        WHERE deleted_at::DATE <> '9999-12-01'
    )
    GROUP BY customer_id
)
SELECT d.customer_id, missed_delete_at, count(*) AS active_rows, max(__effective_from_date) AS active_since
FROM deletes d
JOIN stg_customer s ON s.customer_id IS NOT DISTINCT FROM d.customer_id AND __is_active = 1
GROUP BY d.customer_id, missed_delete_at
HAVING active_since IS NULL OR active_since <= missed_delete_at
