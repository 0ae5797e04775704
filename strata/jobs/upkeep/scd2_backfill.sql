-- Every distinct state of each customer, chained in order of change time.
WITH versions AS (
    SELECT customer_id, full_name, email, phone, city, segment, parent_id, balance, notes, modified_at,
        max(deleted_at) FILTER (deleted_at <= TIMESTAMP '2024-07-01') AS deleted_at,
        min(__data_loaded_at) AS __data_loaded_at
    FROM raw_customer
    WHERE customer_id IS NOT NULL AND modified_at IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lead(modified_at) OVER (
        PARTITION BY customer_id
        ORDER BY modified_at, __data_loaded_at, full_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
            city NULLS FIRST, segment NULLS FIRST, parent_id NULLS FIRST, balance NULLS FIRST, notes NULLS FIRST
    ) AS next_start
    FROM versions
)
SELECT * EXCLUDE (next_start), modified_at AS __effective_from_date,
    strftime(
        CASE
            WHEN coalesce(deleted_at, next_start) IS NULL THEN TIMESTAMP '9999-12-01'
            ELSE greatest(modified_at, least(deleted_at, next_start - INTERVAL 1 MINUTE))
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    (coalesce(deleted_at, next_start) IS NULL)::INTEGER AS __is_active
FROM linked
