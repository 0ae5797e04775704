-- The customers whose versions break a rule of the chain.
WITH versions AS (
    SELECT *, count(*) AS copies FROM stg_customer GROUP BY ALL
), single_faults AS (
    SELECT customer_id,
        greatest(coalesce(sum(copies) FILTER (__is_active = 1), 0) - 1, 0)::BIGINT AS extra_active,
        (sum(copies) - count(*))::BIGINT AS repeated_rows,
        count(*) FILTER (__effective_from_date IS NULL OR __effective_to_date IS NULL) AS null_dates,
        count(*) FILTER (__effective_to_date < __effective_from_date) AS inverted,
        count(*) FILTER (
            (__is_active = 1) <> (__effective_to_date IS NOT DISTINCT FROM TIMESTAMP '9999-12-01')
        ) AS wrong_flag,
        count(*) FILTER (__is_active = 1 AND deleted_at <= TIMESTAMP '2024-07-01') AS active_deleted
    FROM versions
    GROUP BY customer_id
), neighbours AS (
    SELECT customer_id, __effective_from_date AS starts_at,
        lag(__effective_to_date) OVER dated AS end_before, lag(deleted_at) OVER dated AS delete_before
    FROM versions
    WHERE __effective_from_date IS NOT NULL AND __effective_to_date IS NOT NULL
    WINDOW dated AS (PARTITION BY customer_id ORDER BY __effective_from_date, __effective_to_date,
        deleted_at NULLS FIRST)
), pair_faults AS (
    SELECT customer_id,
        count(*) FILTER (starts_at < end_before) AS overlapping,
        count(*) FILTER (
            starts_at > end_before + INTERVAL 1 MINUTE AND end_before IS DISTINCT FROM delete_before
        ) AS gaps
    FROM neighbours
    GROUP BY customer_id
)
SELECT s.*, coalesce(overlapping, 0) AS overlap_count, coalesce(gaps, 0) AS gap_count
FROM single_faults s
LEFT JOIN pair_faults p ON p.customer_id IS NOT DISTINCT FROM s.customer_id
WHERE extra_active + repeated_rows + null_dates + inverted + wrong_flag + active_deleted + overlap_count + gap_count > 0
