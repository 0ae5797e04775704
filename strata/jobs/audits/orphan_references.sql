-- The customers that payments and subscriptions refer to but the history lacks.
WITH mentions AS (
    SELECT 'raw_payment' AS referring_table, customer_id, __data_loaded_at FROM raw_payment
    UNION ALL
    SELECT 'raw_subscription', customer_id, __data_loaded_at FROM raw_subscription
)
SELECT referring_table, customer_id, count(*) AS referring_rows, min(__data_loaded_at) AS first_loaded_at,
    CASE WHEN customer_id IN (
        SELECT customer_id
        FROM raw_customer
        WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_customer), '-infinity')
    )
        THEN 'waiting'
        WHEN customer_id IN (SELECT customer_id FROM raw_customer) THEN 'missed'
        ELSE 'unknown' END AS finding
FROM mentions m
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customer s WHERE s.customer_id = m.customer_id)
GROUP BY referring_table, customer_id
