-- One version for each run of equal stock rows in load-time order.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_code, bin_code, sku
        ORDER BY __data_loaded_at, on_hand NULLS FIRST, reserved NULLS FIRST, stock_state NULLS FIRST,
            deleted_at NULLS FIRST
    ) AS place
    FROM raw_stock
), runs AS (
    SELECT site_code, bin_code, sku, on_hand, reserved, stock_state, min(__data_loaded_at) AS starts_at,
        min(place) AS place,
        last(CASE WHEN deleted_at <= TIMESTAMP '2024-07-01' THEN deleted_at END ORDER BY place) AS due_delete
    FROM (
        SELECT *,
            place - row_number() OVER (
                PARTITION BY site_code, bin_code, sku, on_hand, reserved, stock_state ORDER BY place
            ) AS run
        FROM numbered
    )
    GROUP BY site_code, bin_code, sku, on_hand, reserved, stock_state, run
), linked AS (
    SELECT *, lead(starts_at) OVER (PARTITION BY site_code, bin_code, sku ORDER BY place) AS next_start FROM runs
)
SELECT site_code, bin_code, sku, on_hand, reserved, stock_state, starts_at AS __effective_from_date,
    strftime(
        CASE
            WHEN coalesce(due_delete, next_start) IS NULL THEN TIMESTAMP '9999-12-01'
            ELSE greatest(starts_at, least(due_delete, next_start - INTERVAL 1 MINUTE))
        END,
        '%Y-%m-%d %H:%M:%S.%f'
    ) AS __effective_to_date,
    (coalesce(due_delete, next_start) IS NULL)::INTEGER AS __is_active
FROM linked
