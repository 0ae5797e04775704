-- Each column in which a customer's version differs from the one before.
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
), cells AS (
    SELECT customer_id, version_no, __effective_from_date AS changed_at,
        unnest(['full_name', 'email', 'phone', 'city', 'segment', 'parent_id', 'balance', 'notes']) AS column_name,
        unnest([full_name, email, phone, city, segment, parent_id::VARCHAR, balance::VARCHAR, notes]) AS cell
    FROM versions
)
SELECT n.customer_id, n.version_no, n.column_name, o.cell AS old_value, n.cell AS new_value, n.changed_at
FROM cells n
JOIN cells o ON o.customer_id = n.customer_id AND o.column_name = n.column_name AND o.version_no = n.version_no - 1
WHERE o.cell IS DISTINCT FROM n.cell
