-- The customers of each segment that hold at the start of each day.
SELECT midnight::DATE AS day, segment, count(DISTINCT customer_id) AS customers
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-04-30', INTERVAL 1 DAY) days (midnight)
JOIN stg_customer ON __effective_from_date <= midnight AND midnight < __effective_to_date + INTERVAL 1 MINUTE
WHERE customer_id IS NOT NULL
GROUP BY midnight, segment
