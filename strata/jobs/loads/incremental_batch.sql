-- The subscription rows above the load mark, one for each distinct set of business values.
SELECT subscription_id, customer_id, plan_code, seats, monthly_fee, auto_renew, renews_on, promo_code,
    sales_channel, modified_at,
    max(__is_deleted) AS __is_deleted, max(__deleted_at) AS __deleted_at, count(*) AS copies,
    max(__data_loaded_at) AS __data_loaded_at,
    last(__source_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __source_name,
    last(__entity_name ORDER BY __data_loaded_at, __source_name, __entity_name) AS __entity_name
FROM raw_subscription
WHERE __data_loaded_at > coalesce((SELECT max(__data_loaded_at) FROM stg_subscription), '-infinity')
GROUP BY ALL
