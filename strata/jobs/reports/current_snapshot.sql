-- Each subscription's newest active row, unless it is flagged as deleted.
SELECT subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code, modified_at,
    __effective_from_date AS valid_since
FROM stg_subscription
WHERE __is_active = 1 AND subscription_id IS NOT NULL
QUALIFY __is_deleted IS DISTINCT FROM 1 AND row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY __effective_from_date DESC, __data_loaded_at DESC, customer_id DESC, plan_code DESC, seats DESC,
        monthly_fee DESC, auto_renew DESC, renews_on DESC, promo_code DESC, modified_at DESC, __is_deleted DESC
) = 1
