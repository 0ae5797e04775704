-- Every payment with the customer version that held when it was made.
SELECT p.receipt_no, p.customer_id, p.amount, p.paid_at, c.__effective_from_date AS version_start, c.city, c.segment
FROM (SELECT *, row_number() OVER () AS payment_no FROM raw_payment) p
LEFT JOIN stg_customer c ON c.customer_id = p.customer_id
    AND c.__effective_from_date <= p.paid_at
    AND p.paid_at < c.__effective_to_date + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY payment_no
    ORDER BY c.__effective_from_date DESC, c.__data_loaded_at DESC, c.full_name DESC, c.email DESC,
        c.phone DESC, c.city DESC, c.segment DESC
) = 1
