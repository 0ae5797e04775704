-- Every payment as an active version.
SELECT *, paid_at AS __effective_from_date,
    '9999-12-01 00:00:00.000000' AS __effective_to_date, 1 AS __is_active
FROM raw_payment
