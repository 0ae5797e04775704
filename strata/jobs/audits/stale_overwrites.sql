-- The customers whose last waiting row is older than another waiting or active one.
WITH batch AS (
    SELECT customer_id, modified_at, __data_loaded_at
    FROM raw_customer
    WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_customer), '-infinity')
), last_arrival AS (
    SELECT * FROM batch
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY __data_loaded_at DESC, modified_at DESC NULLS LAST
    ) = 1
), newest AS (
    SELECT customer_id, max(modified_at) AS newest_change_at
    FROM (
        SELECT customer_id, modified_at FROM batch
        UNION ALL
        SELECT customer_id, modified_at FROM stg_customer WHERE __is_active = 1
    )
    GROUP BY customer_id
)
SELECT l.customer_id, l.__data_loaded_at AS arrived_at, l.modified_at AS stale_change_at, n.newest_change_at
FROM last_arrival l
JOIN newest n ON l.customer_id IS NOT DISTINCT FROM n.customer_id
WHERE coalesce(l.modified_at, '-infinity') < n.newest_change_at
