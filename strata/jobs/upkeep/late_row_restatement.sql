-- The customer history with the changes that slipped under the load mark spliced in.
WITH late AS (
    SELECT *, modified_at AS __effective_from_date, true AS is_late
    FROM raw_customer r
    WHERE __data_loaded_at <= (SELECT max(__data_loaded_at) FROM stg_customer)
        AND customer_id IS NOT NULL AND modified_at IS NOT NULL
        AND NOT EXISTS (
            SELECT 1 FROM stg_customer s WHERE s.customer_id = r.customer_id AND s.modified_at = r.modified_at
        )
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, modified_at
        ORDER BY __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC, segment DESC,
            parent_id DESC, balance DESC, notes DESC, deleted_at DESC
    ) = 1
), linked AS (
    SELECT *, lead(__effective_from_date) OVER versions AS next_start,
        is_late OR (__effective_from_date IS NOT NULL AND lead(is_late) OVER versions) AS is_affected,
        CASE WHEN deleted_at <= (SELECT max(__data_loaded_at) FROM stg_customer) THEN deleted_at END AS due_delete
    FROM (SELECT *, false AS is_late FROM stg_customer UNION ALL BY NAME SELECT * FROM late)
    WINDOW versions AS (
        PARTITION BY customer_id
        ORDER BY __effective_from_date NULLS FIRST, is_late, __data_loaded_at, __effective_to_date NULLS FIRST,
            full_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, city NULLS FIRST, segment NULLS FIRST,
            parent_id NULLS FIRST, balance NULLS FIRST, notes NULLS FIRST, modified_at NULLS FIRST,
            deleted_at NULLS FIRST, __source_name, __entity_name, __is_active
    )
)
SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
    __data_loaded_at, __effective_from_date,
    strftime(
        CASE
            WHEN is_affected IS NOT TRUE THEN __effective_to_date
            WHEN coalesce(due_delete, next_start) IS NULL THEN TIMESTAMP '9999-12-01'
            ELSE greatest(__effective_from_date, least(due_delete, next_start - INTERVAL 1 MINUTE))
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    CASE
        WHEN is_affected THEN (coalesce(due_delete, next_start) IS NULL)::INTEGER
        ELSE __is_active
    END AS __is_active,
    is_late
FROM linked
