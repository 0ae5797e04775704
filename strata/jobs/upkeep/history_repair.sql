-- The customer history without repeats, with ends and flags recomputed.
WITH versions AS (
    SELECT DISTINCT * EXCLUDE (__effective_to_date, __is_active)
    FROM stg_customer
    WHERE customer_id IS NOT NULL AND __effective_from_date IS NOT NULL
), linked AS (
    SELECT *, CASE WHEN deleted_at <= TIMESTAMP '2024-07-01' THEN deleted_at END AS due_delete,
        lead(__effective_from_date) OVER (
            PARTITION BY customer_id
            ORDER BY __effective_from_date, __data_loaded_at, full_name NULLS FIRST, email NULLS FIRST,
                phone NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, parent_id NULLS FIRST,
                balance NULLS FIRST, notes NULLS FIRST, modified_at NULLS FIRST, deleted_at NULLS FIRST,
                __source_name, __entity_name
        ) AS next_start
    FROM versions
)
SELECT * EXCLUDE (due_delete, next_start) REPLACE (strftime(deleted_at, '%Y-%m-%d %H:%M:%S.%f') AS deleted_at),
    strftime(
        CASE
            WHEN coalesce(due_delete, next_start) IS NULL THEN TIMESTAMP '9999-12-01'
            ELSE greatest(__effective_from_date, least(due_delete, next_start - INTERVAL 1 MINUTE))
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    (coalesce(due_delete, next_start) IS NULL)::INTEGER AS __is_active
FROM linked
