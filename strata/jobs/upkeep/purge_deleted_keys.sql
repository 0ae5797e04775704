-- The rows and keys that each table loses when long-deleted customers are erased.
WITH deleted AS (
    SELECT customer_id, max(deleted_at) FILTER (deleted_at::DATE <> '9999-12-01') AS deleted_at
    FROM stg_customer
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING NOT bool_or(__is_active = 1)
), purged AS (
    SELECT customer_id AS purged_id
    FROM deleted d
    WHERE deleted_at < TIMESTAMP '2024-04-01'
        AND NOT EXISTS (
            SELECT 1 FROM raw_customer r WHERE r.customer_id = d.customer_id AND r.modified_at > d.deleted_at
        )
)
SELECT 'stg_customer' AS table_name, count(purged_id) AS rows_removed,
    count(*) - count(purged_id) AS rows_kept, count(DISTINCT purged_id) AS keys_removed
FROM stg_customer LEFT JOIN purged ON customer_id = purged_id
UNION ALL
SELECT 'raw_customer' AS table_name, count(purged_id) AS rows_removed,
    count(*) - count(purged_id) AS rows_kept, count(DISTINCT purged_id) AS keys_removed
FROM raw_customer LEFT JOIN purged ON customer_id = purged_id
UNION ALL
SELECT 'stg_subscription' AS table_name, count(purged_id) AS rows_removed,
    count(*) - count(purged_id) AS rows_kept, count(DISTINCT purged_id) AS keys_removed
FROM stg_subscription LEFT JOIN purged ON customer_id = purged_id
UNION ALL
SELECT 'raw_subscription' AS table_name, count(purged_id) AS rows_removed,
    count(*) - count(purged_id) AS rows_kept, count(DISTINCT purged_id) AS keys_removed
FROM raw_subscription LEFT JOIN purged ON customer_id = purged_id
