-- How often each tracked customer column differs from the version before, and how often it alone does.
WITH versions AS (
    SELECT customer_id, state,
        lag(state) OVER (
            PARTITION BY customer_id
            ORDER BY __effective_from_date, __data_loaded_at, full_name NULLS FIRST, email NULLS FIRST,
                phone NULLS FIRST, city NULLS FIRST, segment NULLS FIRST, parent_id NULLS FIRST,
                balance NULLS FIRST, notes NULLS FIRST, modified_at NULLS FIRST
        ) AS state_before
    FROM (
        SELECT DISTINCT *,
            [full_name, email, phone, city, segment, parent_id::TEXT, balance::TEXT, notes, modified_at::TEXT] AS state
        FROM stg_customer
        WHERE customer_id IS NOT NULL AND __effective_from_date IS NOT NULL
    )
), changes AS (
    SELECT customer_id,
        [place FOR place IN range(1, 10) IF state[place] IS DISTINCT FROM state_before[place]] AS places
    FROM versions
    WHERE state_before IS NOT NULL
)
SELECT ['full_name', 'email', 'phone', 'city', 'segment', 'parent_id', 'balance', 'notes', 'modified_at'][place]
        AS column_name,
    count(customer_id) AS changes, count(DISTINCT customer_id) AS keys,
    count(*) FILTER (len(places) = 1) AS sole_changes
FROM range(1, 10) AS tracked(place) LEFT JOIN (SELECT *, unnest(places) AS place FROM changes) USING (place)
GROUP BY place
