-- Each current customer's top ancestor, found by walking down from the roots.
WITH RECURSIVE members AS (
    SELECT customer_id, parent_id
    FROM stg_customer
    WHERE __is_active = 1 AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY __effective_from_date DESC,
        __data_loaded_at DESC, parent_id DESC) = 1
), reached AS (
    SELECT customer_id, customer_id AS root_id, 0 AS depth
    FROM members
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT customer_id FROM members)
    UNION ALL
    SELECT m.customer_id, r.root_id, r.depth + 1 FROM members m JOIN reached r ON m.parent_id = r.customer_id
)
SELECT customer_id, root_id, depth, root_id IS NULL AS in_cycle
FROM members LEFT JOIN reached USING (customer_id)
