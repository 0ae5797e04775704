-- Each subscription's latest row, starting one second after its change.
SELECT *, modified_at + INTERVAL 1 SECOND AS __effective_from_date,
    '9999-12-01 00:00:00.000000' AS __effective_to_date, 1 AS __is_active
FROM raw_subscription
QUALIFY row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY modified_at DESC, __data_loaded_at DESC, customer_id DESC, plan_code DESC, seats DESC,
        monthly_fee DESC, auto_renew DESC, renews_on DESC, promo_code DESC, sales_channel DESC,
        __is_deleted DESC, __deleted_at DESC, __source_name DESC, __entity_name DESC
) = 1
