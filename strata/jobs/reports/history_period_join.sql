-- The periods in which a subscription version and its customer's version both hold.
SELECT DISTINCT s.subscription_id, s.customer_id, s.plan_code, s.seats, c.city, c.segment,
    greatest(s.__effective_from_date, c.__effective_from_date) AS period_start,
    nullif(least(s.__effective_to_date, c.__effective_to_date), TIMESTAMP '9999-12-01')
        + INTERVAL 1 MINUTE AS period_until
FROM stg_subscription s
JOIN stg_customer c ON c.customer_id = s.customer_id
WHERE s.__effective_from_date < s.__effective_to_date + INTERVAL 1 MINUTE
    AND s.__effective_from_date < c.__effective_to_date + INTERVAL 1 MINUTE
    AND c.__effective_from_date < s.__effective_to_date + INTERVAL 1 MINUTE
    AND c.__effective_from_date < c.__effective_to_date + INTERVAL 1 MINUTE
