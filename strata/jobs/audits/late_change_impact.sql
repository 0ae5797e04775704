-- The customers whose state at the end of the first quarter differs from what was known a day after it.
WITH changes AS (
    SELECT customer_id, segment, balance, __data_loaded_at,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY modified_at DESC, __data_loaded_at DESC, segment DESC NULLS LAST, balance DESC NULLS LAST
        ) AS age
    FROM raw_customer
    WHERE customer_id IS NOT NULL AND modified_at <= TIMESTAMP '2024-04-01'
), reported AS (
    SELECT * FROM changes
    WHERE __data_loaded_at <= TIMESTAMP '2024-04-02'
    QUALIFY age = min(age) OVER (PARTITION BY customer_id)
)
SELECT customer_id, r.age IS NOT NULL AS was_reported,
    r.segment AS reported_segment, c.segment AS revised_segment,
    r.balance AS reported_balance, c.balance AS revised_balance,
    c.__data_loaded_at AS revised_at
FROM changes c
LEFT JOIN reported r USING (customer_id)
WHERE c.age = 1 AND (r.age IS NULL OR r.segment IS DISTINCT FROM c.segment OR r.balance IS DISTINCT FROM c.balance)
