-- Unflagged active subscription versions whose newest raw copy is flagged as deleted.
WITH newest AS (
    SELECT subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
        modified_at, __data_loaded_at, __deleted_at
    FROM raw_subscription
    QUALIFY __is_deleted = 1 AND row_number() OVER (
        PARTITION BY subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
            modified_at
        ORDER BY __data_loaded_at DESC, __is_deleted DESC NULLS LAST, __deleted_at DESC NULLS LAST
    ) = 1
)
SELECT * FROM newest r
WHERE EXISTS (
    SELECT 1 FROM stg_subscription s
    WHERE s.__is_active = 1 AND s.__is_deleted IS DISTINCT FROM 1
        AND (
            s.subscription_id, s.customer_id, s.plan_code, s.seats, s.monthly_fee, s.auto_renew, s.renews_on,
            s.promo_code, s.modified_at
        )
        IS NOT DISTINCT FROM (
            r.subscription_id, r.customer_id, r.plan_code, r.seats, r.monthly_fee, r.auto_renew, r.renews_on,
            r.promo_code, r.modified_at
        )
)
