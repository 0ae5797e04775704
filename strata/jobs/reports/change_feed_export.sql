-- The customer history as numbered inserts, updates and deletes.
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY __effective_from_date, __data_loaded_at, full_name NULLS FIRST, email NULLS FIRST,
            phone NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, parent_id NULLS FIRST,
            balance NULLS FIRST, notes NULLS FIRST, modified_at NULLS FIRST, deleted_at NULLS FIRST,
            __source_name NULLS FIRST, __entity_name NULLS FIRST, __effective_to_date NULLS FIRST,
            __is_active NULLS FIRST
    ) AS version_no
    FROM (SELECT DISTINCT * FROM stg_customer)
    WHERE customer_id IS NOT NULL AND __effective_from_date IS NOT NULL
), marked AS (
    SELECT *, coalesce(__is_active <> 1 AND deleted_at <= TIMESTAMP '2024-07-01', false) AS is_deleted
    FROM versions
), feed AS (
    SELECT customer_id, version_no, 0 AS step,
        CASE WHEN lag(is_deleted, 1, true) OVER (PARTITION BY customer_id ORDER BY version_no)
            THEN 'insert' ELSE 'update' END AS operation,
        __effective_from_date AS changed_at, email, segment, balance
    FROM marked
    UNION ALL
    SELECT customer_id, version_no, 1, 'delete', deleted_at, NULL, NULL, NULL FROM marked WHERE is_deleted
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY version_no, step) AS seq,
    operation, changed_at, email, segment, balance
FROM feed
