-- Monthly payments by the customer's segment at the time and today.
WITH payments AS (
    SELECT DISTINCT receipt_no, customer_id, amount, pay_method, paid_at FROM raw_payment WHERE paid_at IS NOT NULL
), as_was AS (
    SELECT p.*, c.segment AS segment_then
    FROM payments p
    LEFT JOIN stg_customer c ON c.customer_id = p.customer_id
        AND c.__effective_from_date <= p.paid_at
        AND p.paid_at < c.__effective_to_date + INTERVAL 1 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY p.receipt_no, p.customer_id, p.amount, p.pay_method, p.paid_at
        ORDER BY c.__effective_from_date DESC, c.__data_loaded_at DESC, c.full_name DESC, c.email DESC,
            c.phone DESC, c.city DESC, c.segment DESC
    ) = 1
), as_is AS (
    SELECT customer_id, segment AS segment_now
    FROM stg_customer
    WHERE __is_active = 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY __effective_from_date DESC,
        __data_loaded_at DESC, full_name DESC, email DESC, phone DESC, city DESC, segment DESC) = 1
)
SELECT date_trunc('month', paid_at)::DATE AS month, segment_then, segment_now,
    count(*) AS payments, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
FROM as_was LEFT JOIN as_is USING (customer_id)
GROUP BY ALL
